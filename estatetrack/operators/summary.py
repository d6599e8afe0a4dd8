"""The daily summary: one row of market figures per city and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.functions.numbers import ratio_half_even
from estatetrack.operators.snapshots import DAY
from estatetrack.operators.stats import city_avg_price


def summarize(days: DataFrame, snapshot: DataFrame, changes: DataFrame,
              deals: DataFrame, counters: DataFrame) -> DataFrame:
    """Assemble the summary of every row of days (city, snapshot_date, has_prev).

    Change figures are null where has_prev is false; a day without snapshot rows
    counts 0 listings and has a null average price.
    """
    prices = city_avg_price(snapshot)
    kinds = [("added", "n_added"), ("removed", "n_removed"), ("drop", "n_drops"), ("rise", "n_rises")]
    agg = changes.groupBy(*DAY).agg(
        *[F.count(F.when(F.col("change_kind") == k, 1)).alias(n) for k, n in kinds],
        *[F.sum(F.when(F.col("change_kind") == k, F.col("change_pct"))).alias(f"_s_{k}") for k in ("drop", "rise")],
        *[F.count(F.when(F.col("change_kind") == k, F.col("change_pct"))).alias(f"_c_{k}") for k in ("drop", "rise")],
    )
    out = days.join(prices, DAY, "left").join(agg, DAY, "left").join(deals, DAY, "left").join(counters, DAY, "left")
    zero = F.lit(0).cast("bigint")
    compared = F.col("has_prev")

    def count(n: str) -> F.Column:
        return F.when(compared, F.coalesce(F.col(n), zero))

    def mean(kind: str, n: str) -> F.Column:
        avg = ratio_half_even(F.col(f"_s_{kind}"), 2, F.col(f"_c_{kind}"), 0, 2, S.PCT)
        return F.when(compared, F.when(count(n) == 0, F.lit(0).cast(S.PCT)).otherwise(avg))

    return out.select(
        *DAY,
        F.coalesce("n_listings", zero).alias("n_listings"),
        F.col("avg_unit_price").cast(S.AVG_PRICE).alias("avg_unit_price"),
        F.col("n_deals").cast("bigint").alias("n_deals"),
        count("n_added").alias("n_added"),
        count("n_removed").alias("n_removed"),
        count("n_drops").alias("n_drops"),
        mean("drop", "n_drops").alias("avg_drop_pct"),
        count("n_rises").alias("n_rises"),
        mean("rise", "n_rises").alias("avg_rise_pct"),
        "site_new_listings", "site_new_customers", "site_viewings",
    )
