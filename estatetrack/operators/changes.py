"""Day-over-day changes of each city's snapshot: added, removed, cheaper, dearer.

A city's day D is compared only when the city has rows on D and on the calendar
day before. Per listing, the previous and next captured rows come from lag and
lead over the (city, listing_id) partitioning the snapshot pick already made,
so the diff of every city and day runs without a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.functions.numbers import ratio_half_even
from estatetrack.operators.snapshots import DAY, LISTING, city_days, latest

KINDS = ["added", "removed", "drop", "rise"]


def diff(snapshot: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Every snapshot row with its change kind on its own day and, for removals, on the next day.

    Output: the snapshot columns (D's for added and retained rows, D-1's for
    removed ones, snapshot_date always D), change_kind in added, removed, drop,
    rise or same, and old_total_price / old_unit_price for retained rows.
    """
    w = Window.partitionBy(*LISTING).orderBy("snapshot_date")
    d = F.col("snapshot_date")
    linked = snapshot.select(
        "*",
        F.lag("snapshot_date").over(w).alias("_prev_date"),
        F.lag("total_price").over(w).alias("_prev_price"),
        F.lag("unit_price").over(w).alias("_prev_unit"),
        F.lead("snapshot_date").over(w).alias("_next_date"),
    )
    days = days if days is not None else city_days(snapshot)
    # The city-day table is bounded by cities x calendar days: broadcast it, so
    # the listing rows keep their (city, listing_id) partitioning.
    flagged = linked.join(F.broadcast(days), DAY, "inner")
    retained = F.col("_prev_date") == F.date_sub(d, 1)
    kind = (
        F.when(retained & (F.col("total_price") < F.col("_prev_price")), "drop")
        .when(retained & (F.col("total_price") > F.col("_prev_price")), "rise")
        .when(retained, "same")
        .when(F.col("has_prev"), "added")
    )
    gone = F.col("has_next") & (F.col("_next_date").isNull() | (F.col("_next_date") != F.date_add(d, 1)))
    # Each row yields its own day's change and, when it is the last day before
    # a removal, the removal on the next day: one pass, no union.
    own = F.struct(d.alias("_day"), kind.alias("change_kind"),
                   F.when(retained, F.col("_prev_price")).alias("old_total_price"),
                   F.when(retained, F.col("_prev_unit")).alias("old_unit_price"))
    removal = F.struct(F.date_add(d, 1).alias("_day"), F.lit("removed").alias("change_kind"),
                       F.lit(None).cast(S.PRICE).alias("old_total_price"),
                       F.lit(None).cast(S.PRICE).alias("old_unit_price"))
    events = F.filter(F.array(F.when(kind.isNotNull(), own), F.when(gone, removal)), lambda e: e.isNotNull())
    exploded = flagged.select(*S.SNAPSHOT_COLUMNS, F.explode(events).alias("_e"))
    return exploded.select(
        *[F.col("_e._day").alias(c) if c == "snapshot_date" else F.col(c) for c in S.SNAPSHOT_COLUMNS],
        "_e.change_kind", "_e.old_total_price", "_e.old_unit_price",
    )


def with_amounts(changes: DataFrame) -> DataFrame:
    """Add change_amount and change_pct to retained rows."""
    new, old = F.col("total_price"), F.col("old_total_price")
    amount = F.when(F.col("change_kind").isin("drop", "rise", "same"), F.abs(new - old).cast(S.PRICE))
    pct = ratio_half_even(amount, 2, old, 2, 2, S.PCT, factor=100)
    return changes.withColumn("change_amount", amount).withColumn("change_pct", F.when(amount.isNotNull(), pct))


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Diff of the stored snapshots of every city and day, with amounts.

    The captured days are read from the stored rows directly: a two-column
    distinct that aggregates map-side, instead of a second pass over the pick.
    """
    return with_amounts(diff(latest(snapshots), city_days(snapshots)))


CHANGE_COLUMNS = ["city", "snapshot_date", "listing_id", "change_kind", "district", "community",
                  "total_price", "old_total_price", "change_amount", "change_pct", "unit_price",
                  "old_unit_price", "gross_area"]


def daily_listing_changes(changes: DataFrame) -> DataFrame:
    """One row per added, removed, cheaper or dearer listing of each compared city and day."""
    return changes.filter(F.col("change_kind").isin(*KINDS)).select(*CHANGE_COLUMNS)


def added_listings(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_kind") == "added").select(*S.SNAPSHOT_COLUMNS)


def removed_listings(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_kind") == "removed").select(*S.SNAPSHOT_COLUMNS)


def retained_listings(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_kind").isin("drop", "rise", "same")).select(
        "city", "snapshot_date", "listing_id", "total_price", "old_total_price")


PRICE_CHANGE_COLUMNS = [*S.SNAPSHOT_COLUMNS, "old_total_price", "change_amount", "change_pct", "old_unit_price"]


def price_drops(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_kind") == "drop").select(*PRICE_CHANGE_COLUMNS)


def price_rises(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_kind") == "rise").select(*PRICE_CHANGE_COLUMNS)


def change_counts(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Listings, added, removed, cheaper, dearer and unchanged per city and day.

    snapshots are the stored rows, copies included: the snapshot holds one row
    per distinct listing, so its size is a distinct count of the stored IDs.
    The five change counts are null on days that are not compared.
    """
    listings = snapshots.groupBy(*DAY).agg(F.countDistinct("listing_id").alias("n_listings"))
    counts = changes.groupBy(*DAY).agg(*[
        F.count(F.when(F.col("change_kind") == k, 1)).alias(n)
        for k, n in [("added", "n_added"), ("removed", "n_removed"), ("drop", "n_drops"),
                     ("rise", "n_rises"), ("same", "n_unchanged")]
    ])
    days = city_days(snapshots).select(*DAY, "has_prev")
    out = listings.join(days, DAY).join(counts, DAY, "left")
    figures = ["n_added", "n_removed", "n_drops", "n_rises", "n_unchanged"]
    return out.select(
        *DAY, "n_listings",
        *[F.when(F.col("has_prev"), F.coalesce(F.col(n), F.lit(0).cast("bigint"))).alias(n) for n in figures],
    )


def mean_change_pct(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded drop and rise percentages of each compared city and day."""
    def mean(kind: str) -> list:
        pct = F.when(F.col("change_kind") == kind, F.col("change_pct"))
        n = F.count(F.when(F.col("change_kind") == kind, 1))
        return [F.sum(pct).alias(f"_s_{kind}"), F.count(pct).alias(f"_c_{kind}"), n.alias(f"_n_{kind}")]

    sums = changes.groupBy(*DAY).agg(*mean("drop"), *mean("rise"))
    days = city_days(snapshot).filter("has_prev").select(*DAY)
    out = days.join(sums, DAY, "left")

    def figure(kind: str):
        avg = ratio_half_even(F.col(f"_s_{kind}"), 2, F.col(f"_c_{kind}"), 0, 2, S.PCT)
        return F.when(F.coalesce(F.col(f"_n_{kind}"), F.lit(0)) == 0, F.lit(0).cast(S.PCT)).otherwise(avg)

    return out.select(*DAY, figure("drop").alias("avg_drop_pct"), figure("rise").alias("avg_rise_pct"))
