"""Market statistics over snapshots: area-weighted prices, deals, listing histories.

Aggregates group by city and day (and district or community where asked) with
map-side partial aggregation, so a community holding a large share of all rows
is summed in every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.functions.numbers import ratio_half_even
from estatetrack.functions.text import strip
from estatetrack.operators import extract as X
from estatetrack.operators.snapshots import DAY, LISTING, city_days


def area_weighted(price_sum: F.Column, area_sum: F.Column) -> F.Column:
    """sum(total_price) x 10000 / sum(gross_area), half to even at 2 decimals; null for a zero area."""
    return ratio_half_even(price_sum, 2, area_sum, 2, 2, S.AVG_PRICE, factor=10000)


def city_avg_price(snapshot: DataFrame) -> DataFrame:
    """Listing count and area-weighted price per m2 of each city and day."""
    agg = snapshot.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.sum("total_price").alias("_p"),
        F.sum("gross_area").alias("_a"),
    )
    return agg.select(*DAY, "n_listings", area_weighted(F.col("_p"), F.col("_a")).alias("avg_unit_price"))


def current_districts(pages: DataFrame) -> DataFrame:
    """Each city's districts from its latest fetched index page; none if that page lists none."""
    rows = X.index_rows(pages)
    latest_day = rows.groupBy("city").agg(F.max("snapshot_date").alias("snapshot_date"))
    return X.districts_from(rows.join(latest_day, DAY, "left_semi")).select("city", "position", "district_slug", "district")


def district_avg_price(snapshot: DataFrame, districts: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Area-weighted price of every indexed district per city and day; 0 where it has no listings.

    days: the cities and days to report, by default those with listings.
    """
    sums = snapshot.groupBy(*DAY, strip(F.col("district")).alias("district")).agg(
        F.sum("total_price").alias("_p"), F.sum("gross_area").alias("_a"), F.count(F.lit(1)).alias("_n"))
    # A name listed twice keeps its first position.
    names = districts.groupBy("city", "district").agg(F.min("position").alias("position"))
    days = days if days is not None else snapshot.select(*DAY).distinct()
    grid = days.join(names, "city")
    out = grid.join(sums, [*DAY, "district"], "left")
    price = F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit(0).cast(S.AVG_PRICE)) \
        .otherwise(area_weighted(F.col("_p"), F.col("_a")))
    return out.select(*DAY, "district", F.col("position").cast("int").alias("position"), price.alias("avg_unit_price"))


def city_deals(pages: DataFrame) -> DataFrame:
    """Yesterday's deals of each city and day, summed over the districts on its index page."""
    districts = X.extract_districts(pages).select(*DAY, "district_slug").distinct()
    deals = X.extract_district_deals(pages)
    joined = districts.join(deals, [*DAY, "district_slug"], "left")
    return joined.groupBy(*DAY).agg(F.sum(F.coalesce("deals", F.lit(0).cast("bigint"))).cast("bigint").alias("n_deals"))


def district_price_pivot(district_prices: DataFrame, city: str) -> DataFrame:
    """District prices of one city spread into one column per indexed district, in index order.

    The column list is the city's district list, which is fixed by its index
    page and does not grow with the data.
    """
    one = district_prices.filter(F.col("city") == city)
    names = [r["district"] for r in one.select("district", "position").distinct().orderBy("position").collect()]
    return one.groupBy("city", "snapshot_date").pivot("district", names).agg(F.first("avg_unit_price")) \
        .orderBy("snapshot_date")


def community_avg_price(snapshot: DataFrame) -> DataFrame:
    """Listing count and area-weighted price per m2 of every community, per city and day."""
    agg = snapshot.groupBy(*DAY, strip(F.col("community")).alias("community")).agg(
        F.count(F.lit(1)).alias("n_listings"), F.sum("total_price").alias("_p"), F.sum("gross_area").alias("_a"))
    return agg.select(*DAY, "community", "n_listings", area_weighted(F.col("_p"), F.col("_a")).alias("avg_unit_price"))


def approx_distinct_listings(snapshots: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per city over all days, with exact row counts."""
    return snapshots.groupBy("city").agg(
        F.approx_count_distinct("listing_id", rsd=0.01).cast("double").alias("n_listings_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_unit_price_quantiles(snapshot: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of price per m2 per city, day and district."""
    value = (F.col("total_price") * F.lit(10000) / F.col("gross_area")).cast("double")
    rows = snapshot.filter(F.col("gross_area") != 0).select(*DAY, "district", value.alias("v"))
    agg = rows.groupBy(*DAY, "district").agg(
        F.count("v").alias("n_listings"),
        F.percentile_approx("v", [0.5, 0.9], 10000).alias("_q"),
    )
    return agg.select(*DAY, "district", "n_listings",
                      F.get(F.col("_q"), 0).alias("p50_unit_price"), F.get(F.col("_q"), 1).alias("p90_unit_price"))


def listing_lifecycle(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Per listing: first and last day seen, days present, removals, price changes, first and last price."""
    seen = snapshot.groupBy(*LISTING).agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("days_present"),
        F.min_by("total_price", "snapshot_date").alias("first_price"),
        F.max_by("total_price", "snapshot_date").alias("last_price"),
    )
    counts = changes.groupBy(*LISTING).agg(
        F.count(F.when(F.col("change_kind") == "removed", 1)).alias("n_removed"),
        F.count(F.when(F.col("change_kind") == "drop", 1)).alias("n_drops"),
        F.count(F.when(F.col("change_kind") == "rise", 1)).alias("n_rises"),
    )
    out = seen.join(counts, LISTING, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(*LISTING, "first_seen", "last_seen", "days_present",
                      F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_drops", zero).alias("n_drops"),
                      F.coalesce("n_rises", zero).alias("n_rises"), "first_price", "last_price")


def relisted_listings(snapshot: DataFrame, snapshots_raw: DataFrame | None = None) -> DataFrame:
    """One row per absence: a run of the city's captured days without the listing, between two days with it.

    Captured days are numbered per city on the small city-day table; a listing's
    consecutive rows then reveal a gap when their day numbers differ by more than one.
    """
    src = snapshots_raw if snapshots_raw is not None else snapshot
    days = src.select(*DAY).distinct()
    numbered = days.withColumn("_day_no", F.row_number().over(Window.partitionBy("city").orderBy("snapshot_date")))
    rows = snapshot.select(*LISTING, "snapshot_date", "total_price").join(F.broadcast(numbered), DAY)
    w = Window.partitionBy(*LISTING).orderBy("snapshot_date")
    linked = rows.select(
        "*",
        F.lag("_day_no").over(w).alias("_prev_no"),
        F.lag("total_price").over(w).alias("price_before"),
    ).filter(F.col("_day_no") - F.col("_prev_no") > 1)
    gone = numbered.select("city", F.col("_day_no").alias("_gone_no"), F.col("snapshot_date").alias("gone_from"))
    out = linked.join(F.broadcast(gone), (linked["city"] == gone["city"]) & (gone["_gone_no"] == linked["_prev_no"] + 1)) \
        .drop(gone["city"])
    return out.select(
        *LISTING, "gone_from", F.col("snapshot_date").alias("back_on"),
        (F.col("_day_no") - F.col("_prev_no") - 1).cast("int").alias("n_days"),
        "price_before", F.col("total_price").alias("price_after"),
    )


def snapshot_key_conflicts(snapshots: DataFrame) -> DataFrame:
    """Listing keys stored more than once for a city and day, and how their rows differ."""
    # Equal rows are told by a number for their other columns, so that tasks don't hold whole rows.
    # Hashes skip nulls, so the number also covers where these stand.
    rest = [c for c in S.SNAPSHOT_COLUMNS if c not in (*S.KEY, "total_price", "crawled_at")]
    content = F.xxhash64(*rest, *[F.isnull(c) for c in rest]).alias("_content")
    exact = snapshots.select(*S.KEY, "total_price", "crawled_at", content) \
        .groupBy(*S.KEY, "total_price", "crawled_at", "_content").agg(F.count(F.lit(1)).alias("_copies"))
    agg = exact.groupBy(*S.KEY).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.countDistinct("total_price").alias("n_prices"),
        F.min("crawled_at").alias("first_crawled_at"),
        F.max("crawled_at").alias("last_crawled_at"),
    ).filter(F.col("n_rows") > 1)
    return agg.select(*S.KEY, F.col("n_rows").cast("bigint").alias("n_rows"), "n_distinct_rows", "n_prices",
                      "first_crawled_at", "last_crawled_at",
                      (F.to_date("last_crawled_at") > F.col("snapshot_date")).alias("late"))


def city_price_index(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Chained daily price index per city from retained listings' price ratios, base 100.

    Per compared day the factor is the geometric mean of new/old prices, an
    aggregate of logs; the chain is a running sum of logs over the small
    city-day table. A day that is not compared breaks the chain for good.
    """
    pairs = changes.filter(F.col("change_kind").isin("drop", "rise", "same")
                           & (F.col("total_price") > 0) & (F.col("old_total_price") > 0))
    logs = pairs.groupBy(*DAY).agg(
        F.sum(F.log(F.col("total_price").cast("double") / F.col("old_total_price").cast("double"))).alias("_sum_log"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    days = city_days(snapshot)
    first_day = days.groupBy("city").agg(F.min("snapshot_date").alias("_base"))
    table = days.join(first_day, "city").join(logs, DAY, "left")
    step = F.when(F.col("snapshot_date") == F.col("_base"), F.lit(0.0)) \
        .when(F.col("has_prev"), F.coalesce(F.col("_sum_log") / F.col("n_pairs"), F.lit(0.0)))
    table = table.withColumn("_step", step)
    w = Window.partitionBy("city").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    broken = F.max(F.when(F.col("_step").isNull(), 1).otherwise(0)).over(w)
    level = F.sum(F.coalesce("_step", F.lit(0.0))).over(w)
    out = table.select(*DAY, F.when(broken == 0, F.lit(100.0) * F.exp(level)).alias("price_index"),
                       F.coalesce("n_pairs", F.lit(0).cast("bigint")).alias("n_pairs"))
    return out
