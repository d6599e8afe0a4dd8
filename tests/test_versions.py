"""Versions, departures and table differences on small made-up snapshots."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.operators import audit, departures, versions
from estatetrack.operators.snapshots import latest
from estatetrack.sources import tables
from tests.snapshots_util import frame, row

D = [dt.date(2024, 1, n) for n in range(1, 8)]


def test_every_captured_day_is_rebuilt_from_versions(spark, data_root):
    for name in ("sf0.001", "odd"):
        snaps = tables.listing_snapshots(spark, f"{data_root.rstrip('/')}/{name}")
        stored = versions.listing_versions(snaps).cache()
        daily = latest(snaps).select("city", "snapshot_date", "listing_id", *S.LISTING_COLUMNS).cache()
        assert stored.count() < daily.count()
        for day in [r[0] for r in daily.select("snapshot_date").distinct().collect()]:
            want = daily.filter(F.col("snapshot_date") == F.lit(day))
            captured = want.select("city").distinct()
            got = versions.snapshot_on(stored, day).join(captured, "city", "left_semi")
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_versions_end_on_changes_and_absences_but_not_on_lost_days(spark):
    rows = [row("bj", d, 1, 100, 50) for d in (D[0], D[1], D[3])]  # no rows of the city on D[2]
    rows += [row("bj", D[0], 2, 100, 50), row("bj", D[3], 2, 100, 50)]  # absent on D[1]
    rows += [row("bj", D[0], 3, 100, 50), row("bj", D[1], 3, 90, 50), row("bj", D[3], 3, 100, 50)]  # an old price returns
    rows += [row("bj", D[0], 4, 100, 50, community="a"), row("bj", D[1], 4, 100, 50, community="a ")]
    got = sorted((r.listing_id, r.valid_from, r.valid_to) for r in versions.listing_versions(frame(spark, rows)).collect())
    assert got == [(1, D[0], D[3]), (2, D[0], D[0]), (2, D[3], D[3]), (3, D[0], D[0]), (3, D[1], D[1]), (3, D[3], D[3]), (4, D[0], D[0]), (4, D[1], D[1])]


def test_medians_are_exact_for_groups_of_every_size(spark):
    pick, groups = random.Random(5), {}
    for n in [*range(1, 25), 999, 1000, 30_000, 30_001]:
        groups[f"g{n}"] = [round(pick.gauss(0, 50), 1 if n % 2 else 6) for _ in range(n)]
    groups[None] = [1.0, 1.0, 1.0, 7.0]
    rows = [(k, v) for k, values in groups.items() for v in values] + [("only nulls", None)]
    found = departures.exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(7), ["k"], "v")
    assert {r.k: r.v for r in found.collect()} == {k: statistics.median(v) for k, v in groups.items()}


def test_time_on_market_counts_only_homes_that_left(spark):
    def listed(days, lid, prices, district="东城", on=D[0]):
        return [(*r[:4], *(on if c == "listed_on" else v for c, v in zip(S.LISTING_COLUMNS, r[4:])))
                for day, price in zip(days, prices) for r in [row("bj", day, lid, price, 50, district=district)]]

    rows = listed(D, 1, [100] * 7)  # still there
    rows += listed(D[:2], 2, [100, 90]) + listed(D[:4], 3, [200, 200, 200, 210], district=" 东城 ")
    rows += listed(D[:3], 4, [0, 5, 5], district="西城", on=None) + listed([D[0], D[6]], 5, [100, 50])  # came back
    found = {r.district: tuple(r)[2:] for r in departures.time_on_market(frame(spark, rows)).collect()}
    assert found == {"东城": (2, 2.0, -2.5), "西城": (1, None, None)}


def test_differences_name_every_value_and_swap_with_their_sides(spark):
    schema = "id int, a string, b decimal(5,2), c date"
    one, two = (spark.createDataFrame(x, "id int, a string, b double, c date").select("id", "a", F.col("b").cast("decimal(5,2)").alias("b"), "c") for x in (
        [(1, "x", 1.5, D[0]), (2, "x ", None, None), (3, "same", 2.0, None)], [(2, "x", 0.0, D[0]), (3, "same", 2.0, None), (4, None, None, None)]))
    assert one.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    keys, columns = ["id"], ["a", "b", "c"]
    got = set(map(tuple, audit.differences(one, two, keys, columns, ("l", "r")).collect()))
    assert got == {(1, "only_l", None, None), (2, "a", "x ", "x"), (2, "b", None, "0.00"), (2, "c", None, "2024-01-01"), (4, "only_r", None, None)}
    swapped = set(map(tuple, audit.differences(two, one, keys, columns, ("r", "l")).collect()))
    assert swapped == {(i, d, y, x) for i, d, x, y in got}
