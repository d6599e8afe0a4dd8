"""Snapshots stored as versions: one row per listing and span of days on which it stayed the same.

A listing changes on few of the days it is online, so versions take a fraction of the
daily rows. All steps are windows over one partitioning by city and listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.operators.snapshots import DAY, LISTING, latest


def listing_versions(snapshots: DataFrame) -> DataFrame:
    """One row per listing and longest run of its city's captured days with equal listing columns.

    Days without any rows of the city don't end a version; a captured day without the
    listing does.
    """
    captured = snapshots.select(*DAY).distinct().withColumn("_day_no", F.row_number().over(Window.partitionBy("city").orderBy("snapshot_date")))
    order = Window.partitionBy(*LISTING).orderBy("snapshot_date")
    values = F.struct(*S.LISTING_COLUMNS)
    linked = latest(snapshots).join(F.broadcast(captured), DAY).select(
        *LISTING, "snapshot_date", *S.LISTING_COLUMNS,
        F.lag("snapshot_date").over(order).alias("_before"),
        (F.lag("_day_no").over(order).eqNullSafe(F.col("_day_no") - 1) & F.lag(values).over(order).eqNullSafe(values)).alias("_same"),
        F.max("snapshot_date").over(Window.partitionBy(*LISTING)).alias("_last"),
    )
    # A version ends on the listing's last day before the next one begins.
    return linked.filter(~F.col("_same")).select(
        *LISTING, F.col("snapshot_date").alias("valid_from"), F.coalesce(F.lead("_before").over(order), "_last").alias("valid_to"), *S.LISTING_COLUMNS)


def listing_price_history(snapshot: DataFrame) -> DataFrame:
    """One row per listing and day on which it first showed a price or another one than before, absences aside.

    snapshot has one row per listing and day. last_shown is the listing's last day
    before its next change.
    """
    order = Window.partitionBy(*LISTING).orderBy("snapshot_date")
    linked = snapshot.select(
        *LISTING, "snapshot_date", "total_price", F.lag("total_price").over(order).alias("old_total_price"), F.lag("snapshot_date").over(order).alias("_before"),
        F.max("snapshot_date").over(Window.partitionBy(*LISTING)).alias("_last"))
    changed = F.col("_before").isNull() | ~F.col("total_price").eqNullSafe(F.col("old_total_price"))
    return linked.filter(changed).select(
        *LISTING, "snapshot_date", "total_price", "old_total_price", F.coalesce(F.lead("_before").over(order), "_last").alias("last_shown"))


def snapshot_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The snapshot of a captured day, rebuilt from versions."""
    at = F.lit(day)
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to") >= at)).select(
        "city", at.alias("snapshot_date"), "listing_id", *S.LISTING_COLUMNS)
