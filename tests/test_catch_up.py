"""Runs of successive days in one folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.operators.listings import snapshot_from_pages
from estatetrack.operators.snapshots import latest
from estatetrack.plans import catch_up, daily
from estatetrack.sources import sinks, tables


@pytest.fixture(scope="module")
def stored(spark, data_root):
    folder = f"{data_root.rstrip('/')}/sf0.001"
    return (tables.all_pages(spark, folder), tables.listing_snapshots(spark, folder), tables.summary_history(spark, folder), tables.cities(spark, folder))


def _bag(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_days_follow_one_another_in_one_or_several_calls(spark, stored, workdir):
    pages, snaps, history, cities = stored
    days = catch_up.run_days(pages)
    assert len(days) > 1
    once = _bag(catch_up.catch_up_runs(spark, *stored, workdir + "/a"))
    # One day by itself, then all days, so that one runs a second time.
    alone = _bag(catch_up.catch_up_runs(spark, *stored, workdir + "/b", days=days[:1]))
    assert alone == [r for r in once if r[1] == str(days[0])]
    assert _bag(catch_up.catch_up_runs(spark, *stored, workdir + "/b")) == once
    for name in ("snapshots", "added_listings", "removed_listings", "price_drops", "price_rises", "daily_summary", "summary_history", "district_prices", "digests"):
        a, b = (spark.read.parquet(daily.tables(workdir + x)[name]) for x in ("/a", "/b"))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name

    # The last day's changes, worked out in plain Python from what the day before left.
    last = days[-1]
    kept = {}
    for r in latest(snaps.filter(F.col("snapshot_date") == F.lit(last - dt.timedelta(days=1)))).collect():
        kept.setdefault(r.city, {})[r.listing_id] = r.total_price
    new = {}
    for r in snapshot_from_pages(pages.filter(F.col("snapshot_date") >= F.lit(last - dt.timedelta(days=1)))).collect():
        new.setdefault((r.city, r.snapshot_date), {})[r.listing_id] = r.total_price
    for city in {r.city for r in cities.collect()}:
        before = new.get((city, last - dt.timedelta(days=1))) or kept.get(city)
        now = new.get((city, last), {})
        row = next(r for r in once if r[:2] == (city, str(last)))
        want = [len(now)] + ([None] * 4 if before is None else [
            len(now.keys() - before.keys()), len(before.keys() - now.keys()),
            sum(now[i] < before[i] for i in now.keys() & before.keys()), sum(now[i] > before[i] for i in now.keys() & before.keys())])
        at = [S.SUMMARY_COLUMNS.index(c) for c in ("n_listings", "n_added", "n_removed", "n_drops", "n_rises")]
        assert [row[i] for i in at] == [str(x) for x in want]

    charts = catch_up.run_history_charts(spark, pages, history, cities, workdir + "/a").collect()
    assert len({(r.city, r.chart, r.series, r.snapshot_date) for r in charts}) == len(charts)
    listings = {(r.city, str(r.snapshot_date)): r.value for r in charts if r.series == "n_listings"}
    assert all(listings[r[0], r[1]] == int(r[2]) for r in once)
    prices = {(r.city, r.snapshot_date, r.district): r.avg_unit_price
              for r in spark.read.schema(catch_up.DISTRICT_PRICES).option("basePath", workdir + "/a/district_prices").parquet(workdir + "/a/district_prices").collect()}
    charted = [r for r in charts if r.chart == "district" and r.snapshot_date in days]
    assert charted and all(prices[r.city, r.snapshot_date, r.series] == r.value for r in charted)


def test_a_run_reads_what_a_daily_run_stored(spark, stored, workdir):
    pages, snaps, history, _ = stored
    first, second = catch_up.run_days(pages)[-2:]
    daily.daily_run(spark, pages, snaps, history, workdir + "/runs", first)
    mine = sinks.read_partitioned(spark, daily.tables(workdir + "/runs")["snapshots"], S.PAGE_SNAPSHOT)
    rows = daily.daily_run(spark, pages, mine, history, workdir + "/runs", second).collect()
    assert any(r.n_added is not None for r in rows)
