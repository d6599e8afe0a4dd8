"""Approximate distinct counts and quantiles stay within the promised error of exact values."""

import math

from pyspark.sql import functions as F

from estatetrack.operators import stats as St
from estatetrack.operators.snapshots import latest
from estatetrack.sources import tables


def test_distinct_listings_within_five_percent(spark, data_root):
    snaps = tables.listing_snapshots(spark, f"{data_root.rstrip('/')}/sf0.01")
    approx = {r["city"]: r["n_listings_approx"] for r in St.approx_distinct_listings(snaps).collect()}
    exact = {r["city"]: r["n"] for r in snaps.groupBy("city").agg(F.countDistinct("listing_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for city, n in exact.items():
        assert abs(approx[city] - n) <= 0.05 * n


def test_quantiles_within_two_percent(spark, data_root):
    snapshot = latest(tables.listing_snapshots(spark, f"{data_root.rstrip('/')}/sf0.01"))
    got = {(r["city"], r["snapshot_date"], r["district"]): r for r in St.approx_unit_price_quantiles(snapshot).collect()}
    values = {}
    for r in snapshot.filter(F.col("gross_area") != 0).select("city", "snapshot_date", "district", "total_price", "gross_area").collect():
        values.setdefault((r[0], r[1], r[2]), []).append(float(r["total_price"] * 10000 / r["gross_area"]))
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        for q, col in ((0.5, "p50_unit_price"), (0.9, "p90_unit_price")):
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(got[key][col] - exact) <= 0.02 * abs(exact), (key, q)
        assert got[key]["n_listings"] == len(vals)
