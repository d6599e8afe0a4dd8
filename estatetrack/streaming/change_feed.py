"""Keep the day-over-day change sets current while snapshot rows arrive as a stream.

Rows of a city and day D change the diff of D and of D+1. Each micro-batch merges
its rows into the current snapshot of their city-days, one row per listing,
rebuilds the diff of exactly those city-days, and replaces their change
partitions: a change that is no longer true is withdrawn. The final change sets
equal a batch diff over the whole table.

A merged city-day is a new version under the batch's number, so a replayed batch
starts from the versions before it and overwrites its own. Only the newest version
is ever read, whatever the number of batches before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from estatetrack import schema as S
from estatetrack.operators import changes as C
from estatetrack.operators.snapshots import DAY, latest
from estatetrack.session import stage
from estatetrack.sources import sinks

VERSIONS_SCHEMA = "city string, snapshot_date date, batch_id bigint"


def _paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"changes": f"{base}/changes", "state": f"{base}/state/snapshots", "versions": f"{base}/state/versions"}


def current_snapshot(spark: SparkSession, out_dir: str, days: DataFrame, before: int) -> DataFrame:
    """The merged rows of the given cities and days as they stood before a batch."""
    paths = _paths(out_dir)
    state = T.StructType(list(S.LISTING_SNAPSHOTS.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        versions = spark.read.schema(VERSIONS_SCHEMA).option("basePath", paths["versions"]).parquet(paths["versions"])
        stored = spark.read.schema(state).option("basePath", paths["state"]).parquet(paths["state"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], S.LISTING_SNAPSHOTS)
    # One row per city and day, on the partition columns: all other folders are skipped.
    newest = versions.filter(F.col("batch_id") < before).join(F.broadcast(days), DAY, "left_semi") \
        .groupBy(*DAY).agg(F.max("batch_id").alias("batch_id"))
    return stored.join(F.broadcast(newest), [*DAY, "batch_id"], "left_semi").select(*S.SNAPSHOT_COLUMNS)


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Merge the batch into the stored snapshots, then replace the changes of the days that it touches."""
    spark = batch.sparkSession
    paths = _paths(out_dir)
    touched = stage(batch.select(*DAY).distinct(), "touched-days")
    if touched.isEmpty():
        return
    merged = latest(current_snapshot(spark, out_dir, touched, batch_id).unionByName(batch.select(*S.SNAPSHOT_COLUMNS)))
    for rows, name in ((merged, "state"), (touched, "versions")):
        (rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", *DAY).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *DAY[: 2 if name == "state" else 0]).parquet(paths[name]))

    def shifted(days: DataFrame, by: int) -> DataFrame:
        return days.select("city", F.date_add("snapshot_date", by).alias("snapshot_date"))

    scope = stage(touched.unionByName(shifted(touched, 1)).distinct(), "scope")
    around = scope.unionByName(shifted(scope, -1)).distinct()
    changes = C.daily_listing_changes(C.snapshot_diff(current_snapshot(spark, out_dir, around, batch_id + 1)))
    sinks.replace_partitions(changes.join(scope, DAY, "left_semi"), paths["changes"], scope)


def start(spark: SparkSession, snapshots_path: str, out_dir: str, checkpoint: str,
          files_per_trigger: int = 100, available_now: bool = True,
          file_glob: str = "*.parquet") -> StreamingQuery:
    stream = spark.readStream.schema(S.LISTING_SNAPSHOTS).option("maxFilesPerTrigger", files_per_trigger) \
        .option("pathGlobFilter", file_glob).parquet(snapshots_path)
    writer = stream.writeStream.foreachBatch(lambda df, i: process_batch(df, i, out_dir)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


CHANGES_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("listing_id", T.LongType()), T.StructField("change_kind", T.StringType()),
    T.StructField("district", T.StringType()), T.StructField("community", T.StringType()),
    T.StructField("total_price", S.PRICE), T.StructField("old_total_price", S.PRICE),
    T.StructField("change_amount", S.PRICE), T.StructField("change_pct", S.PCT),
    T.StructField("unit_price", S.PRICE), T.StructField("old_unit_price", S.PRICE),
    T.StructField("gross_area", S.AREA),
])


def read_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    path = _paths(out_dir)["changes"]
    schema = CHANGES_SCHEMA
    try:
        return sinks.read_partitioned(spark, path, schema).select(*C.CHANGE_COLUMNS)
    except AnalysisException:  # no change written
        return spark.createDataFrame([], schema)


def run_to_end(spark: SparkSession, snapshots_dir: str, out_dir: str, file_glob: str = "*.parquet") -> DataFrame:
    """Feed every snapshot file of snapshots_dir matching file_glob, then return the stored change sets."""
    query = start(spark, snapshots_dir, out_dir, f"{out_dir.rstrip('/')}/_checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return read_changes(spark, out_dir)
