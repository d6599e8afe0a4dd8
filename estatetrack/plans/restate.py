"""Correction of published daily figures after late crawls.

A day's figures are published at a fixed time after it, from the rows crawled by
then. Rows crawled later change the figures of their own day and of the next,
which compares with it. Only those days are computed anew; where a figure
differs, the day's stored figures are replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack import schema as S
from estatetrack.operators import changes as C
from estatetrack.operators.snapshots import DAY, city_days, latest
from estatetrack.operators.summary import summarize
from estatetrack.session import stage
from estatetrack.sources import sinks

FIGURES = ["n_listings", "avg_unit_price", "n_added", "n_removed", "n_drops", "avg_drop_pct", "n_rises", "avg_rise_pct"]
PUBLISHED = T.StructType([f for f in S.SUMMARY.fields if f.name in DAY + FIGURES])
# A day is published at noon of the day after.
DELAY = dt.timedelta(days=1, hours=12)


def _with_reports(snapshots: DataFrame, delay: dt.timedelta) -> DataFrame:
    """Each row once for every day that reports on it, its own and the next, and whether it came too late for that."""
    published_at = F.col("report_day").cast("timestamp") + F.lit(delay)
    return snapshots.withColumn("report_day", F.explode(F.array("snapshot_date", F.date_add("snapshot_date", 1)))) \
        .withColumn("late", F.col("crawled_at") >= published_at)


def _figures(reports: DataFrame) -> DataFrame:
    """The figures of each city and report_day, from that report's own rows of the day and the day before."""
    spark = reports.sparkSession
    # City and report together play the city's part, so that reports don't mix and share one comparison.
    rows = reports.withColumn("city", F.concat_ws("|", F.col("report_day").cast("string"), "city")).select(*S.SNAPSHOT_COLUMNS)
    own_day = F.col("snapshot_date") == F.substring("city", 1, 10).cast("date")
    deals = spark.createDataFrame([], "city string, snapshot_date date, n_deals bigint")
    counters = spark.createDataFrame([], "city string, snapshot_date date, site_new_listings bigint, site_new_customers bigint, site_viewings bigint")
    found = summarize(city_days(rows).filter(own_day).select(*DAY, "has_prev"), latest(rows).filter(own_day),
                      C.snapshot_diff(rows).filter(own_day), deals, counters)
    return found.withColumn("city", F.expr("substring(city, 12)")).select(*PUBLISHED.fieldNames())


def publish_figures(snapshots: DataFrame, path: str, delay: dt.timedelta = DELAY) -> None:
    """Store every day's figures as they stood when the day was published."""
    reports = _with_reports(snapshots, delay).filter(~F.col("late"))
    sinks.replace_partitions(_figures(reports), path, snapshots.select(*DAY).distinct())


def restate_history(snapshots: DataFrame, path: str, delay: dt.timedelta = DELAY) -> DataFrame:
    """Correct the figures stored at path; return each differing figure as published and as it is now.

    A figure is null where it doesn't exist: all of a day without rows by its
    publication, and the changes of a day whose day before has none.
    """
    spark = snapshots.sparkSession
    reports = _with_reports(snapshots, delay)
    # One row per city and day.
    days = reports.filter("late").select("city", "report_day").distinct()
    current = _figures(reports.join(F.broadcast(days), ["city", "report_day"], "left_semi"))
    current = stage(current, "current-figures")
    published = sinks.read_partitioned(spark, path, PUBLISHED)
    both = current.alias("now").join(published.alias("then"), DAY, "left")
    figures = F.explode(F.array(*[F.struct(F.lit(f).alias("figure"), F.col(f"then.{f}").cast("decimal(14,2)").alias("published_value"),
                                           F.col(f"now.{f}").cast("decimal(14,2)").alias("current_value")) for f in FIGURES]))
    differing = both.select(*DAY, figures.alias("f")).select(*DAY, "f.*") \
        .filter(~F.col("published_value").eqNullSafe(F.col("current_value")))
    differing = stage(differing, "restated-figures")
    corrected = differing.select(*DAY).distinct()
    sinks.replace_partitions(current.join(corrected, DAY, "left_semi"), path, corrected)
    return differing
