"""Published figures are corrected where late crawls changed them, and only there."""

import datetime as dt
import os
from decimal import Decimal

from estatetrack.plans import restate as R
from estatetrack.sources import sinks
from tests.snapshots_util import frame, row

D1, D2, D3, D4 = (dt.date(2024, 1, d) for d in (1, 2, 3, 4))


def _at(day, hour):
    return dt.datetime.combine(day, dt.time(hour, 0))


def test_late_rows_restate_their_own_and_the_next_day(spark, workdir):
    rows = [
        row("bj", D1, 1, 100, 50), row("bj", D1, 2, 200, 50),
        row("bj", D2, 1, 100, 50), row("bj", D2, 2, 200, 50),
        # Crawled two days late: the first home was 10 % cheaper on the second day already.
        row("bj", D2, 1, 90, 50, crawled=_at(D4, 15)),
        row("bj", D3, 1, 90, 50), row("bj", D3, 2, 200, 50),
        # Late, but nothing new.
        row("bj", D3, 2, 200, 50, crawled=_at(D4, 16)),
        # After the first day's publication, before the second's.
        row("sh", D1, 7, 100, 50), row("sh", D1, 8, 100, 50, crawled=_at(D2, 13)), row("sh", D2, 8, 100, 50),
        # A whole day that was crawled late.
        row("gz", D1, 9, 100, 40, crawled=_at(D3, 1)),
    ]
    snaps, path = frame(spark, rows), workdir + "/figures"
    R.publish_figures(snaps, path)
    stamp = os.path.getmtime(f"{path}/city=sh/snapshot_date={D2}")
    got = {(r["city"], r["snapshot_date"], r["figure"]): (r["published_value"], r["current_value"])
           for r in R.restate_history(snaps, path).collect()}
    n = Decimal
    assert got == {
        ("bj", D2, "avg_unit_price"): (n("30000.00"), n("29000.00")),
        ("bj", D2, "n_drops"): (n(0), n(1)), ("bj", D2, "avg_drop_pct"): (n(0), n(10)),
        ("bj", D3, "n_drops"): (n(1), n(0)), ("bj", D3, "avg_drop_pct"): (n(10), n(0)),
        ("sh", D1, "n_listings"): (n(1), n(2)),
        ("gz", D1, "n_listings"): (None, n(1)), ("gz", D1, "avg_unit_price"): (None, n(25000)),
    }
    assert os.path.getmtime(f"{path}/city=sh/snapshot_date={D2}") == stamp
    stored = {(r["city"], r["snapshot_date"]): r["n_drops"] for r in sinks.read_partitioned(spark, path, R.PUBLISHED).collect()}
    assert (stored["bj", D2], stored["bj", D3]) == (1, 0)
    assert R.restate_history(snaps, path).isEmpty()
    R.publish_figures(snaps, path + "-later", dt.timedelta(days=30))
    assert R.restate_history(snaps, path + "-later", dt.timedelta(days=30)).isEmpty()
