"""Re-extraction of every stored crawl day, resumable after a stop.

Pending days are rebuilt in groups, oldest first, so a stop costs at most the group
at work. A day counts as done once its snapshot and quarantine partitions are
written and its completion mark is stored; a restarted backfill skips the marked
days and rewrites the others, so a partial write is always replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.functions import urls
from estatetrack.operators import extract as X
from estatetrack.operators.listings import parted, rejected_pages, snapshot_from_pages
from estatetrack.session import checkpoint_root, stage
from estatetrack.sources import sinks


def _done_days(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("city string, snapshot_date date, completed boolean") \
            .option("basePath", path).parquet(path).select("city", "snapshot_date").distinct()
    except AnalysisException:  # nothing marked yet
        return None


def reextract_backfill(spark: SparkSession, pages: DataFrame, out_dir: str, group_days: int = 30) -> DataFrame:
    """Rebuild the snapshot partitions of every crawl day not yet marked done; return all of them.

    group_days crawl days are rebuilt at once by one set of Spark jobs.
    """
    checkpoint_root(spark)
    paths = {n: f"{out_dir.rstrip('/')}/{n}" for n in ("snapshots", "rejected_pages", "backfill_marks")}
    pending = pages.select(urls.city_of(F.col("url")).alias("city"), "snapshot_date") \
        .filter(F.col("city").isNotNull()).distinct()
    done = _done_days(spark, paths["backfill_marks"])
    if done is not None:
        pending = pending.join(done, ["city", "snapshot_date"], "left_anti")
    pending = stage(pending, "pending-days")
    # One value per calendar day.
    days = [r[0] for r in pending.select("snapshot_date").distinct().sort("snapshot_date").collect()]
    for i in range(0, len(days), group_days):
        group = F.col("snapshot_date").isin(days[i:i + group_days])
        _rebuild(pages.filter(group), pending.filter(group), paths)
    return sinks.read_partitioned(spark, paths["snapshots"], S.PAGE_SNAPSHOT).select(*S.PAGE_SNAPSHOT_COLUMNS)


def _rebuild(pages: DataFrame, scope: DataFrame, paths: dict[str, str]) -> None:
    """Write the snapshots and rejected pages of the cities and days in scope, then mark them as done."""
    read, judged = parted(stage(X.read_pages(pages, details=True), "read-pages"))
    judged = judged.join(scope, ["city", "snapshot_date"], "left_semi")
    sinks.replace_partitions(rejected_pages(judged), paths["rejected_pages"], scope)
    snapshot = snapshot_from_pages(read, judged).join(scope, ["city", "snapshot_date"], "left_semi")
    sinks.replace_partitions(snapshot, paths["snapshots"], scope)
    sinks.replace_partitions(scope.withColumn("completed", F.lit(True)), paths["backfill_marks"], scope)
