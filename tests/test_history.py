"""Stored summary history: typed reading, a day written twice, appending and replacing days."""

import datetime as dt
from decimal import Decimal

from estatetrack import schema as S
from estatetrack.operators import history as Hs

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def stored(spark):
    # Made-up history rows in the stored text format.
    def r(day, hour, n, price, drop, counter):
        return ("bj", day, dt.datetime.combine(day, dt.time(hour)), n, price, 3, 1, 2, 1, drop, 0, "0",
                counter, " 12 ", None, [("东城", "78600.00"), ("海淀", "0"), ("东城", "1.00")])
    return spark.createDataFrame([
        r(D1, 10, 5, "61690.00", "2.56%", " 7 "),
        r(D2, 10, 6, "60000.00", "1.00%", "8"),
        r(D2, 12, 7, "60100.50", "0", "--"),
    ], S.SUMMARY_HISTORY)


def test_typed_history_takes_latest_write_and_parses(spark):
    typed = {r["snapshot_date"]: r for r in Hs.summary_history_typed(stored(spark)).collect()}
    assert typed[D2]["n_listings"] == 7 and typed[D2]["avg_unit_price"] == Decimal("60100.50")
    assert typed[D2]["avg_drop_pct"] == Decimal("0.00") and typed[D2]["site_new_listings"] is None
    assert typed[D1]["avg_drop_pct"] == Decimal("2.56") and typed[D1]["site_new_listings"] == 7
    assert typed[D1]["site_new_customers"] == 12 and typed[D1]["site_viewings"] is None
    prices = {(r["snapshot_date"], r["district"]): (r["position"], r["avg_unit_price"])
              for r in Hs.history_district_prices(stored(spark)).collect()}
    assert prices[(D1, "东城")] == (1, Decimal("78600.00")) and prices[(D1, "海淀")] == (2, Decimal("0.00"))


def test_append_replaces_same_day_and_adds_new(spark):
    daily = spark.createDataFrame(
        [("bj", D2, 9, Decimal("1.00"), None, None, None, None, None, None, None, None, None, None),
         ("bj", D3, 10, Decimal("2.00"), None, None, None, None, None, None, None, None, None, None)], S.SUMMARY)
    appended = {r["snapshot_date"]: r for r in Hs.summary_history_append(stored(spark), daily).collect()}
    assert set(appended) == {D1, D2, D3}
    assert appended[D2]["n_listings"] == 9 and appended[D1]["n_listings"] == 5
    latest = Hs.latest_per_city(Hs.summary_history_append(stored(spark), daily)).collect()
    assert [(r["city"], r["snapshot_date"]) for r in latest] == [("bj", D3)]
