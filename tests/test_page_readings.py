"""Pages read once give the same figures as pages read by every job, and deals follow the index pages."""

import re

import pytest
from pyspark.sql import functions as F

from estatetrack import jobs
from estatetrack.operators import extract, listings, stats
from estatetrack.operators.snapshots import DAY
from estatetrack.plans import backfill, daily
from estatetrack.session import stage
from estatetrack.sources import tables


def _bag(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_frontier_reads_html_once(spark, data_root, monkeypatch):
    """The plans that frontier and coverage jobs run hold a single scan with HTML."""
    scans = []
    stage = jobs.stage

    def html_scans(df):
        return len(re.findall(r"FileScan parquet \[[^\]]*\bhtml#", df._jdf.queryExecution().executedPlan().toString()))

    def counted(df, name):
        scans.append(html_scans(df))
        return stage(df, name)

    monkeypatch.setattr(jobs, "stage", counted)
    folder = f"{data_root.rstrip('/')}/sf0.001"
    for job, most in ((jobs.crawl_frontier, 1), (jobs.crawl_coverage, 1), (jobs.parse_coverage, 1), (jobs.retry_set, 1)):
        scans.clear()
        last = job(spark, folder)
        assert scans == [1] * most and html_scans(last) == 0, job.__name__


def test_deals_trend_sums_up_to_city_deals(spark, data_root):
    folder = f"{data_root.rstrip('/')}/sf0.001"
    trend = jobs.district_deals_trend(spark, folder)
    sums = trend.groupBy(*DAY).agg(F.sum("deals").alias("n_deals"))
    assert _bag(sums) == _bag(stats.city_deals(tables.all_pages(spark, folder))) and trend.count() > sums.count()
    assert trend.count() == trend.select(*DAY, "district_slug").distinct().count()


@pytest.mark.parametrize("plan, job", [(daily, jobs.daily_run), (backfill, jobs.reextract_backfill)])
def test_runs_store_what_one_scan_of_html_finds(spark, data_root, monkeypatch, plan, job):
    scans = []

    def counted(df, name):
        scans.extend(re.findall(r"FileScan parquet \[[^\]]*\bhtml#", df._jdf.queryExecution().executedPlan().toString()))
        return stage(df, name)

    monkeypatch.setattr(plan, "stage", counted)
    job(spark, f"{data_root.rstrip('/')}/sf0.001")
    assert len(scans) == 1


def test_pages_read_already_are_not_read_again(spark, data_root):
    read = extract.read_pages(tables.crawl_pages(spark, f"{data_root.rstrip('/')}/sf0.001"), details=True)
    assert extract.read_pages(read, details=True) is read
    judged = listings.parted(read)[1]
    assert judged._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
