"""Streaming ingest and change feed end equal to the batch jobs, across a restart."""

import os

from pyspark.sql import functions as F

from estatetrack.operators import changes as C
from estatetrack.operators import listings as L
from estatetrack.sources import tables
from estatetrack.streaming import change_feed, page_ingest


def _split(df, folder, parts):
    """Write df as several files in shuffled order, each file one micro-batch."""
    shuffled = df.withColumn("_part", (F.xxhash64(*df.columns) % parts + parts) % parts)
    for i in range(parts):
        shuffled.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")


def _bag(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_page_ingest_restart_equals_batch(spark, data_root, workdir):
    folder = f"{data_root.rstrip('/')}/sf0.001"
    pages = tables.crawl_pages(spark, folder)
    staged = workdir + "/pages"
    _split(pages, staged, 3)
    out, ck = workdir + "/out", workdir + "/ck"
    src = staged + "/part0"
    # First run sees one file, the restart sees all of them.
    q = page_ingest.start(spark, src, out, ck)
    q.awaitTermination()
    for i in (1, 2):
        for name in os.listdir(f"{staged}/part{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{staged}/part{i}/{name}", f"{src}/more{i}-{name}")
    q = page_ingest.start(spark, src, out, ck)
    q.awaitTermination()
    got = page_ingest.read_snapshot(spark, out)
    assert _bag(got) == _bag(L.snapshot_from_pages(pages))


def test_change_feed_equals_batch(spark, data_root, workdir):
    folder = f"{data_root.rstrip('/')}/sf0.001"
    snaps = tables.listing_snapshots(spark, folder)
    staged = workdir + "/snaps"
    _split(snaps, staged, 4)
    got = change_feed.run_to_end(spark, staged + "/*", workdir + "/out")
    assert _bag(got) == _bag(C.daily_listing_changes(C.snapshot_diff(snaps)))
