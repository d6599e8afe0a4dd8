"""Stored snapshots: one row per listing, city and day, and which days were captured.

All per-listing work is partitioned by (city, listing_id). Tables of captured
city-days are bounded by the number of cities times the calendar days, never by
the number of listings, and are broadcast to the listing side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatetrack import schema as S

LISTING = ["city", "listing_id"]
DAY = ["city", "snapshot_date"]


def latest(snapshots: DataFrame, with_counts: bool = False) -> DataFrame:
    """Per city, day and listing_id, the stored row with the latest crawled_at.

    Rows are hash-partitioned by (city, listing_id); the pick is a window on
    that partitioning, and the diff's look-back windows reuse the same
    partitioning and sort order, so snapshot and diff cost one shuffle. Rows
    tied on crawled_at are stored copies of one another.
    """
    w = Window.partitionBy(*LISTING, "snapshot_date").orderBy(F.col("crawled_at").desc())
    ranked = snapshots.repartition(*[F.col(c) for c in LISTING]).withColumn("_rank", F.row_number().over(w))
    if with_counts:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ranked = ranked.withColumn("n_rows", F.count(F.lit(1)).over(whole))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def city_days(snapshot: DataFrame) -> DataFrame:
    """Captured days of each city, flagged by whether the day before and after were captured.

    One row per city and day: bounded by the calendar, not by the number of listings.
    """
    days = snapshot.select(*DAY).distinct()
    before = days.select("city", F.date_add("snapshot_date", 1).alias("snapshot_date"), F.lit(True).alias("has_prev"))
    after = days.select("city", F.date_sub("snapshot_date", 1).alias("snapshot_date"), F.lit(True).alias("has_next"))
    return (
        days.join(before, DAY, "left").join(after, DAY, "left")
        .select(*DAY, F.coalesce("has_prev", F.lit(False)).alias("has_prev"),
                F.coalesce("has_next", F.lit(False)).alias("has_next"))
    )


def scan_snapshot(snapshots: DataFrame) -> DataFrame:
    """Chosen row per listing, city and day with its stored copies and whether the day before was captured."""
    chosen = latest(snapshots, with_counts=True)
    days = city_days(snapshots).select(*DAY, F.col("has_prev").alias("previous_day_captured"))
    return chosen.join(F.broadcast(days), DAY, "left").select(*S.SNAPSHOT_COLUMNS, "n_rows", "previous_day_captured")
