"""Chained price index: geometric mean of retained listings' ratios; a missed day ends the chain."""

import datetime as dt
import math

from estatetrack.operators import changes as C
from estatetrack.operators import stats as St
from tests.snapshots_util import frame, row

D = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]


def test_index_chain_and_break(spark):
    rows = [
        row("bj", D[0], 1, 100, 50), row("bj", D[0], 2, 200, 50),
        row("bj", D[1], 1, 110, 50), row("bj", D[1], 2, 180, 50), row("bj", D[1], 3, 999, 50),
        row("bj", D[2], 1, 110, 50),
        # D[3] not captured: D[4] and later have no index.
        row("bj", D[4], 1, 120, 50),
        row("bj", D[4], 4, 0, 50),
    ]
    snaps = frame(spark, rows)
    got = {r["snapshot_date"]: (r["price_index"], r["n_pairs"]) for r in St.city_price_index(snaps, C.snapshot_diff(snaps)).collect()}
    assert got[D[0]] == (100.0, 0)
    day1 = 100 * math.sqrt((110 / 100) * (180 / 200))
    assert math.isclose(got[D[1]][0], day1, rel_tol=1e-12) and got[D[1]][1] == 2
    assert math.isclose(got[D[2]][0], day1, rel_tol=1e-12) and got[D[2]][1] == 1
    assert got[D[4]] == (None, 0)
    assert set(got) == {D[0], D[1], D[2], D[4]}
