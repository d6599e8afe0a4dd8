"""Keep the typed listing snapshot current while crawl pages arrive as a stream.

Each micro-batch is reduced to narrow extracted rows (index links, list-page
items, judged detail pages), stored per batch so a replayed batch overwrites
itself. The snapshot partitions of the cities and days the batch touched are
then rebuilt from all stored rows of those days. The choice among retries
depends only on attempt and fetch_id, never on arrival order, so the final
snapshot equals a batch build over the whole page table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from estatetrack import schema as S
from estatetrack.operators import extract as X
from estatetrack.operators.listings import judged_details, rejected_pages, snapshot_from_pages
from estatetrack.session import stage
from estatetrack.sources import sinks

STATE = ("index", "lists", "details")


def _paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {"snapshots": f"{base}/snapshots", "rejected_pages": f"{base}/rejected_pages",
            **{s: f"{base}/state/{s}" for s in STATE}}


def _store(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "batch_id").parquet(path))


def _load(spark: SparkSession, path: str, like: DataFrame, days: DataFrame) -> DataFrame:
    try:
        schema = T.StructType(list(like.schema.fields) + [T.StructField("batch_id", T.LongType())])
        stored = spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:  # nothing stored yet
        return like.limit(0)
    return stored.drop("batch_id").join(F.broadcast(days), "snapshot_date", "left_semi")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the batch's extracted rows, then rebuild the snapshot of the days it touched."""
    spark = batch.sparkSession
    paths = _paths(out_dir)
    # The batch is read twice rather than cached: a cached task's HTML is many times its part of the file.
    read = stage(X.read_pages(batch), "read-pages")
    extracted = {"index": X.index_rows(read), "lists": X.list_rows(read), "details": judged_details(batch)}
    for name, df in extracted.items():
        _store(df, paths[name], batch_id)
    scope = stage(read.select("city", "snapshot_date").filter(F.col("city").isNotNull()).distinct(), "scope")
    days = scope.select("snapshot_date").distinct()
    state = {name: _load(spark, paths[name], df, days) for name, df in extracted.items()}
    judged = state["details"]
    snapshot = snapshot_from_pages(None, judged, index=state["index"], lists=state["lists"]) \
        .join(scope, ["city", "snapshot_date"], "left_semi")
    sinks.replace_partitions(rejected_pages(judged).join(scope, ["city", "snapshot_date"], "left_semi"),
                             paths["rejected_pages"], scope)
    sinks.replace_partitions(snapshot, paths["snapshots"], scope)


def start(spark: SparkSession, pages_path: str, out_dir: str, checkpoint: str,
          files_per_trigger: int = 100, available_now: bool = True,
          file_glob: str = "*.parquet") -> StreamingQuery:
    """Start the ingest over a folder (or file) of crawl pages with a checkpointed progress log."""
    stream = spark.readStream.schema(S.CRAWL_PAGES).option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", file_glob).parquet(pages_path)
    writer = stream.writeStream.foreachBatch(lambda df, i: process_batch(df, i, out_dir)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    path = _paths(out_dir)["snapshots"]
    return sinks.read_partitioned(spark, path, S.PAGE_SNAPSHOT).select(*S.PAGE_SNAPSHOT_COLUMNS)


def run_to_end(spark: SparkSession, pages_dir: str, out_dir: str, file_glob: str = "*.parquet") -> DataFrame:
    """Ingest every page file of pages_dir matching file_glob, then return the stored snapshot."""
    query = start(spark, pages_dir, out_dir, f"{out_dir.rstrip('/')}/_checkpoint", file_glob=file_glob)
    query.awaitTermination()
    return read_snapshot(spark, out_dir)
