"""The running summary history: typed reading, appending, trend series and gaps.

The stored history holds one row per city and day (a few hundred rows per city
per year) with its figures formatted as text; it is parsed once here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.functions.text import strip, to_decimal, to_long
from estatetrack.operators import extract as X
from estatetrack.operators.snapshots import DAY


def _latest_written(history: DataFrame) -> DataFrame:
    w = Window.partitionBy(*DAY).orderBy(F.col("written_at").desc())
    return history.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def _pct(c: F.Column) -> F.Column:
    return to_decimal(F.regexp_replace(c, "%\\z", ""), 8, 2)


def summary_history_typed(history: DataFrame) -> DataFrame:
    """One typed row per city and day of the stored history; of a day written twice, the later."""
    chosen = _latest_written(history)
    return chosen.select(
        *DAY,
        "n_listings",
        to_decimal(F.col("avg_unit_price"), 14, 2).alias("avg_unit_price"),
        "n_deals", "n_added", "n_removed", "n_drops",
        _pct(F.col("avg_drop_pct")).alias("avg_drop_pct"),
        "n_rises",
        _pct(F.col("avg_rise_pct")).alias("avg_rise_pct"),
        *[to_long(strip(F.col(c))).alias(c) for c in ("site_new_listings", "site_new_customers", "site_viewings")],
        "written_at",
    )


def history_district_prices(history: DataFrame) -> DataFrame:
    """The stored per-district prices in long form; a district named twice keeps its first element."""
    chosen = _latest_written(history)
    long = chosen.select(*DAY, F.posexplode("district_prices").alias("_pos", "_e"))
    first = long.groupBy(*DAY, F.col("_e.district").alias("district")).agg(
        F.min_by(F.col("_e.avg_unit_price"), F.col("_pos")).alias("_price"), F.min("_pos").alias("_pos"))
    return first.select(*DAY, "district", (F.col("_pos") + 1).cast("int").alias("position"),
                        to_decimal(F.col("_price"), 14, 2).alias("avg_unit_price"))


def summary_history_append(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored history extended with new daily rows, matched by column name; new rows replace stored ones."""
    stored = summary_history_typed(history).drop("written_at")
    kept = stored.join(daily.select(*DAY), DAY, "left_anti")
    return kept.unionByName(daily.select(*[c for c in S.SUMMARY_COLUMNS if c in daily.columns]),
                            allowMissingColumns=True).select(*S.SUMMARY_COLUMNS)


def city_trend(appended: DataFrame) -> DataFrame:
    """Listing count, average price and deals per city by ascending day."""
    return appended.select(*DAY, "n_listings", "avg_unit_price", "n_deals").orderBy("city", "snapshot_date")


def district_trend(history_prices: DataFrame, district_prices: DataFrame, current: DataFrame) -> DataFrame:
    """Per-district price series by ascending day, for the districts now on each city's index page."""
    cols = [*DAY, "district", "avg_unit_price"]
    fresh = district_prices.select(*cols)
    old = history_prices.select(*cols).join(fresh.select(*DAY, "district"), [*DAY, "district"], "left_anti")
    series = old.unionByName(fresh)
    names = current.select("city", "district").distinct()
    return series.join(names, ["city", "district"], "left_semi").select(*cols) \
        .orderBy("city", "district", "snapshot_date")


def latest_per_city(rows: DataFrame) -> DataFrame:
    """Each city's row with the latest snapshot_date."""
    w = Window.partitionBy("city").orderBy(F.col("snapshot_date").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def history_gaps(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Calendar days strictly inside a city's tracked span with neither a summary row nor snapshot rows."""
    tracked = history.select(*DAY).unionByName(snapshots.select(*DAY)).distinct()
    span = tracked.groupBy("city").agg(F.min("snapshot_date").alias("_lo"), F.max("snapshot_date").alias("_hi"))
    days = span.filter(F.datediff("_hi", "_lo") > 1).select(
        "city", F.explode(F.sequence(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("snapshot_date"))
    return days.join(tracked, DAY, "left_anti").select("city", F.col("snapshot_date").alias("missing_date"))


def district_deals_trend(pages: DataFrame) -> DataFrame:
    """Yesterday's deals of every district on each day's index page, by city, district and ascending day; 0 when unknown."""
    key = [*DAY, "district_slug"]
    # A slug linked twice keeps the name of its first link.
    named = X.extract_districts(pages).groupBy(*key).agg(F.min_by("district", "position").alias("district"))
    return named.join(X.extract_district_deals(pages), key, "left").select(
        *key, "district", F.coalesce("deals", F.lit(0).cast("bigint")).alias("deals")).orderBy("city", "district_slug", "snapshot_date")
