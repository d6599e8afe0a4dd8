"""Writers of partitioned result tables with per-day replacement.

Tables are Parquet or CSV, partitioned by city and snapshot_date. Writing replaces
exactly the partitions written; a city and day in scope that produced no rows
is overwritten with an empty partition, so an empty result also replaces what
an earlier run left there. Tables without days are published whole, in versions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITIONS = ["city", "snapshot_date"]
OPTIONS = {"parquet": {}, "csv": {"header": True}}


def _partition_dir(path: str, city: str, day: dt.date) -> str:
    return f"{path.rstrip('/')}/city={city}/snapshot_date={day.isoformat()}"


def replace_partitions(df: DataFrame, path: str, scope: DataFrame | None = None,
                       partitions: list[str] = PARTITIONS, kind: str = "parquet") -> None:
    """Write df partitioned by city and day, replacing only those partitions.

    scope: (city, snapshot_date) pairs this write is responsible for. Pairs of
    scope without rows in df are cleared. The pairs are bounded by the
    calendar and the city list, never by the number of rows. kind is parquet or
    csv; CSV files begin with a header line.
    """
    spark = df.sparkSession
    earlier = _files(spark, path, df.schema, kind) if scope is not None else {}
    # Rebalance on the partition columns: each city-day is written by few tasks
    # (few files) while adaptive execution splits a city-day too large for one.
    (df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partitions).format(kind).options(**OPTIONS[kind]).save(path))
    if scope is None:
        return
    # The write gave new files to every pair with rows, so the file names tell which
    # pairs have none, and df isn't computed a second time to find them.
    written = {pair for file, pair in _files(spark, path, df.schema, kind).items() if file not in earlier}
    data_schema = T.StructType([f for f in df.schema.fields if f.name not in partitions])
    for row in scope.select(*partitions).distinct().collect():
        if (row["city"], row["snapshot_date"].isoformat()) not in written:
            blank = spark.createDataFrame([], data_schema)
            blank.write.mode("overwrite").format(kind).options(**OPTIONS[kind]).save(_partition_dir(path, row["city"], row["snapshot_date"]))


def _files(spark: SparkSession, path: str, schema: T.StructType, kind: str) -> dict[str, tuple[str, str]]:
    """The data files stored below path with their city and day; none if path doesn't exist yet."""
    try:
        files = read_partitioned(spark, path, schema, kind).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    # Folder names are escaped by the writer, and once more where they stand in a file's address.
    return {f: tuple(unquote(unquote(part)).partition("=")[2] for part in f.split("/")[-3:-1]) for f in files}


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, kind: str = "parquet") -> DataFrame:
    """Read a partitioned table back with its declared schema."""
    return spark.read.schema(schema).option("basePath", path).format(kind).options(**OPTIONS[kind]).load(path)


def publish(df: DataFrame, path: str) -> None:
    """Store df as the newest version of a whole table.

    A version counts once all its rows are written, so readers see the one before
    it until then, and also after a stop midway.
    """
    spark, folder = df.sparkSession, f"version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{path}/{folder}")
    newest = _versions(spark, path).agg(F.max("version")).first()[0]
    spark.range(1).select(F.lit((newest or 0) + 1).cast("bigint").alias("version"), F.lit(folder).alias("folder")) \
        .write.mode("append").parquet(f"{path}/finished")


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest finished version of a table, empty if there is none."""
    newest = _versions(spark, path).agg(F.max_by("folder", "version")).first()[0]
    return spark.read.schema(schema).parquet(f"{path}/{newest}") if newest else spark.createDataFrame([], schema)


def _versions(spark: SparkSession, path: str) -> DataFrame:
    schema = "version bigint, folder string"
    try:
        return spark.read.schema(schema).parquet(f"{path}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
