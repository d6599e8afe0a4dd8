"""Daily runs one after another, each starting from what the one before it stored.

The output folder is the job's memory: its first use fills it with the snapshots and
the history that exist already, and every run reads yesterday's snapshot from it and
leaves today's. Days can be run in one call or in several, and run again; the stored
rows are the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.functions import urls
from estatetrack.operators import extract as X
from estatetrack.operators import history as Hs
from estatetrack.operators import stats as St
from estatetrack.operators.listings import parted, rejected_pages, snapshot_from_pages
from estatetrack.operators.snapshots import DAY, latest
from estatetrack.plans import daily as D
from estatetrack.session import checkpoint_root, stage
from estatetrack.sources import sinks
from estatetrack.sources.pages import label

DISTRICT_PRICES = "city string, snapshot_date date, district string, position int, avg_unit_price decimal(14,2)"


def of_cities(pages: DataFrame, cities: DataFrame, names: list[str] | None) -> DataFrame:
    """Pages of the cities with these names, of all if there are none given."""
    if names is None:
        return pages
    codes = [r["city"] for r in cities.filter(F.col("city_name").isin(names)).select("city").collect()]
    return pages.filter(urls.city_of(F.col("url")).isin(codes))


def _begin(spark: SparkSession, snapshots: DataFrame, history: DataFrame, paths: dict[str, str], mark: str) -> None:
    """Fill a new output folder; one that was left half filled is filled again."""
    try:
        spark.read.schema("begun boolean").parquet(mark).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        sinks.replace_partitions(latest(snapshots).select(*S.SNAPSHOT_COLUMNS), paths["snapshots"])
        sinks.replace_partitions(Hs.summary_history_typed(history).select(*S.SUMMARY_COLUMNS), paths["summary_history"])
        spark.createDataFrame([(True,)], "begun boolean").write.mode("overwrite").parquet(mark)


def run_days(pages: DataFrame) -> list[dt.date]:
    """Days on which detail pages were requested, in order: at most one for each day of the calendar."""
    found = label(pages).filter("page_kind = 'detail'").select("snapshot_date").distinct().collect()
    return sorted(r["snapshot_date"] for r in found)


def catch_up_runs(spark: SparkSession, pages: DataFrame, snapshots: DataFrame, history: DataFrame, cities: DataFrame,
                  out_dir: str, names: list[str] | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """Run every crawl day in order and return its summary rows, one per city and day.

    names limits the runs to some cities, days to some days. A run whose pages give no
    listing at all leaves an earlier snapshot of that day in place, but is itself
    compared and summarised as empty.
    """
    checkpoint_root(spark)
    paths = D.tables(out_dir)
    _begin(spark, snapshots, history, paths, f"{out_dir.rstrip('/')}/begun")
    days = sorted(days) if days is not None else run_days(pages)
    chosen = of_cities(pages, cities, names).filter(F.col("snapshot_date").isin(days))
    # All days' HTML is read in one pass, unless the caller did it.
    every_page, every_judged = parted(stage(X.read_pages(chosen, details=True), "read-pages") if "html" in chosen.columns else chosen)
    for day in days:
        judged, read = (df.filter(F.col("snapshot_date") == F.lit(day)) for df in (every_judged, every_page))
        run_cities = stage(read.filter(F.col("city").isNotNull()).select(*DAY).distinct(), "run-cities")
        today = stage(snapshot_from_pages(read, judged).withColumnRenamed("fetched_at", "crawled_at").select(*S.SNAPSHOT_COLUMNS), "today")
        sinks.replace_partitions(rejected_pages(judged), paths["rejected_pages"], run_cities)
        sinks.replace_partitions(today, paths["snapshots"])
        stored = sinks.read_partitioned(spark, paths["snapshots"], S.LISTING_SNAPSHOTS).select(*S.SNAPSHOT_COLUMNS)
        summary = D.store_run(spark, day, run_cities, today, stored, read, paths)
        prices = St.district_avg_price(today, X.extract_districts(read), run_cities)
        sinks.replace_partitions(prices, paths["district_prices"], run_cities)
        sinks.replace_partitions(summary, paths["summary_history"])
        D.store_digests(spark, run_cities, paths)
    ran = every_page.select(*DAY).distinct()
    return sinks.read_partitioned(spark, paths["daily_summary"], S.SUMMARY).select(*S.SUMMARY_COLUMNS).join(F.broadcast(ran), DAY, "left_semi")


def run_history_charts(spark: SparkSession, pages: DataFrame, history: DataFrame, cities: DataFrame, out_dir: str,
                       names: list[str] | None = None) -> DataFrame:
    """Series of the city and the district chart, from what the runs stored below out_dir.

    history is the one that was there before the runs; only its district prices are
    read, as the runs keep its other figures. Districts are those on each city's latest
    index page.
    """
    paths = D.tables(out_dir)
    kept = sinks.read_partitioned(spark, paths["summary_history"], S.SUMMARY)
    figures = ["n_listings", "avg_unit_price", "n_deals"]
    whole = kept.unpivot(DAY, [F.col(c).cast(S.AVG_PRICE).alias(c) for c in figures], "series", "value").withColumn("chart", F.lit("city"))

    columns = [*DAY, "district", "avg_unit_price"]
    ran = sinks.read_partitioned(spark, paths["runs"], "city string, snapshot_date date, completed boolean").select(*DAY).distinct()
    earlier = Hs.history_district_prices(history).join(F.broadcast(ran), DAY, "left_anti").select(*columns)
    series = earlier.unionByName(spark.read.schema(DISTRICT_PRICES).option("basePath", paths["district_prices"]).parquet(paths["district_prices"]).select(*columns))
    # One row for each district on a city's index page.
    current = St.current_districts(pages).select("city", "district").distinct()
    districts = series.join(F.broadcast(current), ["city", "district"], "left_semi").select(
        *DAY, F.lit("district").alias("chart"), F.col("district").alias("series"), F.col("avg_unit_price").alias("value"))
    found = whole.unionByName(districts).filter(F.col("value").isNotNull())
    if names is not None:
        found = found.join(F.broadcast(cities.filter(F.col("city_name").isin(names)).select("city")), "city", "left_semi")
    return found.select("city", "chart", "series", "snapshot_date", "value").orderBy("city", "chart", "series", "snapshot_date")
