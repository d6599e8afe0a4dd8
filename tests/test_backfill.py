"""Re-extraction of all stored days resumes from the days not yet marked done."""

import os

import pytest

from estatetrack.operators import listings as L
from estatetrack.plans import backfill as B
from estatetrack.sources import tables


def _bag(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_backfill_rerun_skips_marked_days_and_keeps_rows(spark, data_root, workdir):
    pages = tables.crawl_pages(spark, f"{data_root.rstrip('/')}/sf0.001")
    out = workdir + "/backfill"
    first = _bag(B.reextract_backfill(spark, pages, out))
    assert first == _bag(L.snapshot_from_pages(pages))
    marks = sorted(os.listdir(out + "/backfill_marks"))
    stamps = {m: os.path.getmtime(f"{out}/snapshots/{m}") for m in os.listdir(out + "/snapshots") if m.startswith("city=")}
    second = _bag(B.reextract_backfill(spark, pages, out))
    assert second == first
    assert sorted(os.listdir(out + "/backfill_marks")) == marks
    assert {m: os.path.getmtime(f"{out}/snapshots/{m}") for m in stamps} == stamps


def test_a_stopped_backfill_keeps_its_finished_days(spark, data_root, workdir, monkeypatch):
    pages = tables.all_pages(spark, f"{data_root.rstrip('/')}/sf0.001")
    out, rebuild, groups = workdir + "/backfill", B._rebuild, []

    def stops_at_second(pages, scope, paths):
        groups.append(scope)
        if len(groups) == 2:
            raise RuntimeError("stopped")
        rebuild(pages, scope, paths)

    monkeypatch.setattr(B, "_rebuild", stops_at_second)
    with pytest.raises(RuntimeError):
        B.reextract_backfill(spark, pages, out, group_days=1)
    marked = {(r["city"], str(r["snapshot_date"])) for r in spark.read.parquet(out + "/backfill_marks").collect()}
    assert marked == {(r["city"], str(r["snapshot_date"])) for r in groups[0].collect()}
    rest = []
    monkeypatch.setattr(B, "_rebuild", lambda p, scope, paths: (rest.append(scope), rebuild(p, scope, paths)))
    resumed = _bag(B.reextract_backfill(spark, pages, out))
    assert not marked & {(r["city"], str(r["snapshot_date"])) for s in rest for r in s.collect()}
    assert resumed == _bag(L.snapshot_from_pages(pages))
