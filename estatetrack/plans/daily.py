"""The daily run: pages to snapshot, diff with yesterday, summary, history, digest.

Every output is written per city and day with partition replacement, so a
rerun of a day (after a stop or a finished run) leaves exactly what one clean
run writes and never touches other days. The clock is never read: the run day
is a parameter, by default the latest crawl day in the page table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack import schema as S
from estatetrack.operators import changes as C
from estatetrack.operators import extract as X
from estatetrack.operators import history as Hs
from estatetrack.operators import report as R
from estatetrack.operators import stats as St
from estatetrack.operators.listings import parted, rejected_pages, snapshot_from_pages
from estatetrack.operators.snapshots import DAY, latest
from estatetrack.operators.summary import summarize
from estatetrack.session import checkpoint_root, stage
from estatetrack.sources import sinks

CHANGE_SETS = {"added": "added_listings", "removed": "removed_listings", "drop": "price_drops", "rise": "price_rises"}

PRICE_CHANGE_SCHEMA = T.StructType(list(S.LISTING_SNAPSHOTS.fields) + [
    T.StructField("old_total_price", S.PRICE), T.StructField("change_amount", S.PRICE),
    T.StructField("change_pct", S.PCT), T.StructField("old_unit_price", S.PRICE),
])


def change_set_schema(kind: str) -> T.StructType:
    return PRICE_CHANGE_SCHEMA if kind in ("drop", "rise") else S.LISTING_SNAPSHOTS


def tables(out_dir: str) -> dict[str, str]:
    """Locations of the tables a daily run writes below out_dir."""
    names = ["snapshots", "rejected_pages", "added_listings", "removed_listings", "price_drops", "price_rises",
             "daily_summary", "district_prices", "summary_history", "digests", "runs"]
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in names}


def latest_crawl_day(pages: DataFrame) -> dt.date:
    """The latest snapshot_date of the page table: a one-value aggregate."""
    return pages.agg(F.max("snapshot_date")).first()[0]


def write_snapshot(snapshot: DataFrame, path: str, scope: DataFrame | None = None) -> DataFrame:
    """Store snapshots partitioned by city and day and read them back with the declared schema."""
    sinks.replace_partitions(snapshot, path, scope)
    schema = S.LISTING_SNAPSHOTS if "crawled_at" in snapshot.columns else S.PAGE_SNAPSHOT
    return sinks.read_partitioned(snapshot.sparkSession, path, schema).select(*schema.fieldNames())


def write_change_sets(changes: DataFrame, paths: dict[str, str], scope: DataFrame) -> None:
    """Write the four change sets, each its own table; an empty set clears the day."""
    for kind, name in CHANGE_SETS.items():
        rows = changes.filter(F.col("change_kind") == kind)
        cols = C.PRICE_CHANGE_COLUMNS if kind in ("drop", "rise") else S.SNAPSHOT_COLUMNS
        sinks.replace_partitions(rows.select(*cols), paths[name], scope)


def daily_run(spark: SparkSession, pages: DataFrame, stored_snapshots: DataFrame, history: DataFrame,
              out_dir: str, run_day: dt.date | None = None) -> DataFrame:
    """Run one crawl day end to end and return its summary rows, one per city with pages that day.

    stored_snapshots may be the snapshots that an earlier run stored.
    """
    checkpoint_root(spark)
    paths = tables(out_dir)
    day = run_day or latest_crawl_day(pages)
    today_pages = pages.filter(F.col("snapshot_date") == F.lit(day))
    # One pass over the HTML of all kinds of pages.
    read, judged = parted(stage(X.read_pages(today_pages, details=True), "read-pages"))
    # Every write asks for the run's cities: stored, so that URLs aren't searched each time.
    run_cities = stage(read.select("city").filter(F.col("city").isNotNull()).distinct().withColumn("snapshot_date", F.lit(day)), "run-cities")
    sinks.replace_partitions(rejected_pages(judged), paths["rejected_pages"], run_cities)
    today = write_snapshot(snapshot_from_pages(read, judged), paths["snapshots"], run_cities) \
        .filter(F.col("snapshot_date") == F.lit(day))
    summary = store_run(spark, day, run_cities, _with_crawl_time(today), _with_crawl_time(stored_snapshots), read, paths)
    # A city's latest index page may be one of another day.
    every_day = read.unionByName(X.read_pages(pages.filter(F.col("snapshot_date") != F.lit(day))))
    sinks.replace_partitions(St.district_avg_price(today, St.current_districts(every_day)), paths["district_prices"], run_cities)

    appended = Hs.summary_history_append(history, summary)
    append_history(appended, paths["summary_history"], run_cities)
    store_digests(spark, run_cities, paths)
    return summary


def _with_crawl_time(snapshot: DataFrame) -> DataFrame:
    """Snapshots built from pages call the time of the crawl fetched_at."""
    return snapshot.withColumnRenamed("fetched_at", "crawled_at").select(*S.SNAPSHOT_COLUMNS)


def store_run(spark: SparkSession, day: dt.date, run_cities: DataFrame, today: DataFrame, stored: DataFrame,
              pages: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Compare a run's snapshot with the one stored for the day before, store change sets and summary, return the summary."""
    yesterday = latest(stored.filter(F.col("snapshot_date") == F.lit(day - dt.timedelta(days=1))))
    prev_cities = yesterday.select("city").distinct().withColumn("_prev", F.lit(True))
    today_days = run_cities.join(prev_cities, "city", "left").select(
        *DAY, F.coalesce("_prev", F.lit(False)).alias("has_prev"), F.lit(False).alias("has_next"))
    yesterday_days = prev_cities.join(run_cities.select("city", F.lit(True).alias("_today")), "city", "left").select(
        "city", F.lit(day - dt.timedelta(days=1)).alias("snapshot_date"), F.lit(False).alias("has_prev"),
        F.coalesce("_today", F.lit(False)).alias("has_next"))
    combined = today.unionByName(yesterday.select(*S.SNAPSHOT_COLUMNS))
    changes = C.with_amounts(C.diff(combined, today_days.unionByName(yesterday_days))).filter(F.col("snapshot_date") == F.lit(day))
    # Unchanged listings are the bulk of a snapshot and no one reads them here.
    changes = stage(changes.filter(F.col("change_kind").isin(*C.KINDS)), "changes")
    write_change_sets(changes, paths, run_cities)
    summary = summarize(today_days.select(*DAY, "has_prev"), today.select(*DAY, "total_price", "gross_area"),
                        changes, St.city_deals(pages), X.extract_market_counters(pages))
    sinks.replace_partitions(summary, paths["daily_summary"], run_cities)
    return sinks.read_partitioned(spark, paths["daily_summary"], S.SUMMARY).select(*S.SUMMARY_COLUMNS) \
        .filter(F.col("snapshot_date") == F.lit(day)).join(F.broadcast(run_cities), DAY, "left_semi")


def store_digests(spark: SparkSession, run_cities: DataFrame, paths: dict[str, str]) -> None:
    """Store the digest text of a run's history rows and mark the run as completed."""
    history_now = sinks.read_partitioned(spark, paths["summary_history"], S.SUMMARY).select(*S.SUMMARY_COLUMNS)
    sinks.replace_partitions(R.daily_digest(history_now.join(run_cities, DAY, "left_semi")), paths["digests"], run_cities)
    sinks.replace_partitions(run_cities.withColumn("completed", F.lit(True)), paths["runs"], run_cities)


def append_history(appended: DataFrame, path: str, scope: DataFrame) -> None:
    """Write the history: stored days once, and the run's days replaced on every run."""
    spark = appended.sparkSession
    try:
        existing = stage(sinks.read_partitioned(spark, path, S.SUMMARY).select(*DAY).distinct(), "existing")
        new_days = appended.join(existing, DAY, "left_anti")
    except AnalysisException:  # no history written yet
        new_days = appended
    fresh = appended.join(scope, DAY, "left_semi")
    to_write = new_days.join(scope, DAY, "left_anti").unionByName(fresh)
    sinks.replace_partitions(to_write, path, scope)
