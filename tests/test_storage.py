"""Partitioned sinks: a rerun replaces exactly its days, empty results clear a day, runs are idempotent."""

import datetime as dt
import os

from pyspark.sql import functions as F

from estatetrack import jobs
from estatetrack import schema as S
from estatetrack.plans import daily as D
from estatetrack.sources import sinks, tables
from tests.snapshots_util import frame, row

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_rerun_replaces_only_its_day_and_empty_result_clears(spark, workdir):
    path = workdir + "/t"
    first = frame(spark, [row("bj", D1, 1, 100, 50), row("bj", D2, 2, 200, 50), row("sh", D2, 3, 300, 50)])
    sinks.replace_partitions(first, path)
    stamp = os.path.getmtime(f"{path}/city=bj/snapshot_date={D1.isoformat()}")
    again = frame(spark, [row("bj", D2, 4, 210, 50)])
    scope = spark.createDataFrame([("bj", D2), ("sh", D2)], "city string, snapshot_date date")
    sinks.replace_partitions(again, path, scope)
    back = sinks.read_partitioned(spark, path, S.LISTING_SNAPSHOTS)
    got = sorted((r["city"], r["snapshot_date"], r["listing_id"]) for r in back.collect())
    assert got == [("bj", D1, 1), ("bj", D2, 4)]
    assert os.path.getmtime(f"{path}/city=bj/snapshot_date={D1.isoformat()}") == stamp


def test_replacement_computes_its_input_once_and_keeps_odd_city_names(spark, workdir):
    path, seen = workdir + "/t", spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = frame(spark, [row("a b%:c", D1, 1, 100, 50), row("sh", D1, 2, 200, 50)]).coalesce(1)
    scope = spark.createDataFrame([("a b%:c", D1), ("sh", D1), ("sh", D2)], "city string, snapshot_date date")
    for runs in (1, 2):
        sinks.replace_partitions(rows.mapInArrow(counted, rows.schema), path, scope)
        assert seen.value == 2 * runs
        back = sinks.read_partitioned(spark, path, S.LISTING_SNAPSHOTS)
        assert sorted((r["city"], r["listing_id"]) for r in back.collect()) == [("a b%:c", 1), ("sh", 2)]


def test_daily_run_twice_writes_the_same_tables(spark, data_root, workdir):
    folder = f"{data_root.rstrip('/')}/sf0.001"
    pages, snaps = tables.crawl_pages(spark, folder), tables.listing_snapshots(spark, folder)
    history = tables.summary_history(spark, folder)
    once = sorted(tuple(r) for r in D.daily_run(spark, pages, snaps, history, workdir + "/a").collect())
    paths = D.tables(workdir + "/b")
    # A stopped run left a partial snapshot behind.
    stale = frame(spark, [row("qh", dt.date(2026, 11, 8), 1, 1, 1)]).withColumnRenamed("crawled_at", "fetched_at")
    sinks.replace_partitions(stale, paths["snapshots"])
    D.daily_run(spark, pages, snaps, history, workdir + "/b")
    twice = sorted(tuple(r) for r in D.daily_run(spark, pages, snaps, history, workdir + "/b").collect())
    assert once == twice
    assert len(once) == pages.select(F.regexp_extract("url", r"//([a-z]+)\.", 1)).distinct().count()
    for name in ("snapshots", "added_listings", "removed_listings", "price_drops", "price_rises",
                 "daily_summary", "district_prices", "summary_history", "digests", "rejected_pages"):
        a = spark.read.parquet(D.tables(workdir + "/a")[name])
        b = spark.read.parquet(paths[name])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_csv_copies_follow_an_emptied_day(spark, workdir):
    path = workdir + "/csv"
    scope = spark.createDataFrame([("bj", D1), ("bj", D2)], "city string, snapshot_date date")
    first = frame(spark, [row("bj", D1, 1, 100, 50), row("bj", D2, 2, 200, 50)])
    sinks.replace_partitions(first, path, scope, kind="csv")
    sinks.replace_partitions(first.filter("listing_id = 1"), path, scope, kind="csv")
    assert [r["listing_id"] for r in sinks.read_partitioned(spark, path, S.LISTING_SNAPSHOTS, "csv").collect()] == [1]


def test_readers_keep_the_finished_version_of_a_whole_table(spark, workdir):
    path = workdir + "/whole"
    assert sinks.read_published(spark, path, "x bigint").isEmpty()
    sinks.publish(spark.range(3).toDF("x"), path)
    # A stopped run wrote rows, but never finished its version.
    spark.range(9).toDF("x").write.parquet(path + "/version-stopped")
    assert sinks.read_published(spark, path, "x bigint").count() == 3
    sinks.publish(spark.range(5).toDF("x"), path)
    assert sinks.read_published(spark, path, "x bigint").count() == 5


def test_jobs_replace_only_their_days_in_a_given_folder(spark, data_root, workdir):
    folder = f"{data_root.rstrip('/')}/sf0.001"
    once = jobs.write_snapshot(spark, folder, workdir).count()
    other = frame(spark, [row("zz", D1, 1, 100, 50)])
    sinks.replace_partitions(other, workdir + "/snapshots")
    assert jobs.write_snapshot(spark, folder, workdir).count() == once + 1
    assert jobs.geocode_dimension(spark, folder, workdir).count() == jobs.geocode_dimension(spark, folder, workdir).count()
