"""How long homes stayed on the market, with exact medians of groups of any size."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatetrack.functions.text import strip
from estatetrack.operators.snapshots import LISTING


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """keys and the exact median of each group's values; groups without values are left out.

    An approximate summary names two values closely around the median. How many rows lie
    below them is counted in every task, and only the few distinct values between them
    are put in order, so that no task holds a group.
    """
    rows = rows.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    around = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", [0.499, 0.501], 10000).alias("_q"))
    same = functools.reduce(Column.__and__, [F.col(f"r.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys])
    joined = rows.alias("r").join(around.alias("a"), same).select(*[F.col(f"r.{k}") for k in keys], "_v", "_n", "_q").filter(F.col("_v") <= F.col("_q")[1])
    # All values below the first bound count as one.
    counted = joined.groupBy(*keys, F.when(F.col("_v") >= F.col("_q")[0], F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()))
    placed = counted.withColumn("_upto", upto)
    ranks = [F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1]
    middle = [F.max(F.when((F.col("_upto") >= r) & (F.col("_upto") - F.col("_c") < r), F.col("_v"))) for r in ranks]
    return placed.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias(value))


def time_on_market(snapshot: DataFrame) -> DataFrame:
    """Per city and district: listings that left, their median days online and median price change in percent.

    snapshot has one row per listing and day. A listing has left if its last day is
    before the city's last; its district is that of its last row.
    """
    last = F.max_by(F.struct(strip(F.col("district")).alias("district"), "listed_on", "total_price"), "snapshot_date")
    seen = snapshot.groupBy(*LISTING).agg(F.max("snapshot_date").alias("_day"), last.alias("_last"), F.min_by("total_price", "snapshot_date").alias("_first"))
    ends = snapshot.groupBy("city").agg(F.max("snapshot_date").alias("_end"))  # one row per city
    days = F.datediff("_day", "_last.listed_on")
    first, price = F.col("_first").cast("double"), F.col("_last.total_price").cast("double")
    left = seen.join(F.broadcast(ends), "city").filter(F.col("_day") < F.col("_end")).select(
        "city", F.col("_last.district").alias("district"),
        F.when(days >= 0, days).alias("median_days"),
        F.when(first != 0, (price - first) * 100 / first).alias("median_change_pct"))
    keys = ["city", "district"]
    out = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_left"))
    for value in ("median_days", "median_change_pct"):
        out = out.join(exact_medians(left, keys, value), keys, "left")
    return out.select(*keys, "n_left", "median_days", "median_change_pct")
