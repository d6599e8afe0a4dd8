"""Day-over-day changes and the daily summary on a hand-worked pair of snapshots."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from estatetrack.operators import changes as C
from estatetrack.operators import report as R
from estatetrack.operators import stats as St
from estatetrack.operators.snapshots import city_days, latest
from estatetrack.operators.summary import summarize
from tests.snapshots_util import frame, row

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def pair(spark):
    rows = [
        row("bj", D1, 1, 800, 100), row("bj", D2, 1, 799, 100),
        row("bj", D1, 2, 400, 50), row("bj", D2, 2, 380, 50),
        row("bj", D1, 3, 500, 80, "朝阳"), row("bj", D2, 3, 525, 80, "朝阳"),
        row("bj", D1, 4, 300, 60, "朝阳"), row("bj", D2, 4, 300, 60, "朝阳"),
        row("bj", D1, 5, 350, 70, "朝阳"),
        row("bj", D2, 6, "900.5", 120, "朝阳"),
        row("bj", D1, 7, 180, 90, "燕郊"), row("bj", D2, 7, 180, 90, "燕郊"),
        # A stored copy and an earlier crawl of the same day: the latest crawl wins.
        row("bj", D2, 2, 380, 50),
        row("bj", D2, 3, 999, 80, "朝阳", crawled=dt.datetime(2024, 1, 2, 8, 0)),
    ]
    return frame(spark, rows)


def test_change_sets(spark):
    snaps = pair(spark)
    changes = C.snapshot_diff(snaps)
    got = {(r["listing_id"], r["change_kind"]): r for r in C.daily_listing_changes(changes).collect()}
    assert set(got) == {(1, "drop"), (2, "drop"), (3, "rise"), (5, "removed"), (6, "added")}
    assert got[(1, "drop")]["change_pct"] == Decimal("0.12")
    assert got[(1, "drop")]["change_amount"] == Decimal("1.00")
    assert got[(2, "drop")]["change_pct"] == Decimal("5.00")
    assert got[(3, "rise")]["change_amount"] == Decimal("25.00")
    assert got[(5, "removed")]["total_price"] == Decimal("350.00")
    assert got[(5, "removed")]["snapshot_date"] == D2
    assert all(r["snapshot_date"] == D2 for r in got.values())


def test_summary_and_district_prices(spark):
    snaps = pair(spark)
    snapshot = latest(snaps)
    days = city_days(snaps).select("city", "snapshot_date", "has_prev")
    empty_deals = spark.createDataFrame([], "city string, snapshot_date date, n_deals bigint")
    empty_counters = spark.createDataFrame(
        [], "city string, snapshot_date date, site_new_listings bigint, site_new_customers bigint, site_viewings bigint")
    summary = {r["snapshot_date"]: r for r in summarize(days, snapshot, C.snapshot_diff(snaps), empty_deals, empty_counters).collect()}
    s = summary[D2]
    assert (s["n_listings"], s["n_added"], s["n_removed"], s["n_drops"], s["n_rises"]) == (6, 1, 1, 2, 1)
    assert s["avg_unit_price"] == Decimal("61690.00")
    assert s["avg_drop_pct"] == Decimal("2.56") and s["avg_rise_pct"] == Decimal("5.00")
    first = summary[D1]
    assert first["n_added"] is None and first["avg_drop_pct"] is None and first["n_listings"] == 6

    districts = spark.createDataFrame(
        [("bj", 1, "dongcheng", "东城"), ("bj", 2, "chaoyang", "朝阳"), ("bj", 3, "haidian", "海淀")],
        "city string, position int, district_slug string, district string")
    prices = {r["district"]: r["avg_unit_price"] for r in
              St.district_avg_price(snapshot, districts).filter(F.col("snapshot_date") == D2).collect()}
    assert prices == {"东城": Decimal("78600.00"), "朝阳": Decimal("66365.38"), "海淀": Decimal("0.00")}


def test_digest_text(spark):
    row_ = [("bj", D2, 6, Decimal("61690.00"), None, 1, 1, 2, Decimal("2.56"), 0, None, 12, 3, None)]
    df = spark.createDataFrame(row_, "city string, snapshot_date date, n_listings bigint, avg_unit_price decimal(14,2), "
                                     "n_deals bigint, n_added bigint, n_removed bigint, n_drops bigint, avg_drop_pct decimal(8,2), "
                                     "n_rises bigint, avg_rise_pct decimal(8,2), site_new_listings bigint, "
                                     "site_new_customers bigint, site_viewings bigint")
    out = R.daily_digest(df).first()
    assert out["digest_text"] == (
        "本期统计信息：\n线上总套数：6套，均价：61690.00元/平米\n昨日成交数：-套\n新上房源数：1套\n"
        "下架房源数：1套\n降价房源数：2套，均降：2.56%\n涨价房源数：0套，均涨：0\n\n站点统计信息：\n"
        "新增房源数：12套\n新增客户数：3人\n新增带看数：-次\n")
    assert out["digest_html"] == "<p>" + out["digest_text"].replace("\n", "<br>") + "</p>"


def brute_force(rows):
    """Plain-Python diff of stored rows: (city, day, id) -> change kind."""
    snap = {}
    for r in rows:
        key = (r[0], r[1], r[2])
        if key not in snap or r[3] > snap[key][3]:
            snap[key] = r
    days = {(c, d) for c, d, _ in snap}
    out = {}
    for (c, d) in days:
        prev = d - dt.timedelta(days=1)
        if (c, prev) not in days:
            continue
        today = {k[2]: v for k, v in snap.items() if k[0] == c and k[1] == d}
        before = {k[2]: v for k, v in snap.items() if k[0] == c and k[1] == prev}
        for lid, v in today.items():
            if lid not in before:
                out[(c, d, lid)] = "added"
            elif v[9] < before[lid][9]:
                out[(c, d, lid)] = "drop"
            elif v[9] > before[lid][9]:
                out[(c, d, lid)] = "rise"
        for lid in before:
            if lid not in today:
                out[(c, d, lid)] = "removed"
    return out


def test_diff_matches_brute_force_with_gaps_and_copies(spark):
    rng = random.Random(7)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in (0, 1, 2, 4, 5)]
    rows = []
    for city in ("bj", "sh"):
        for d in days:
            if city == "sh" and d == days[2]:
                continue
            for lid in range(1, 40):
                if rng.random() < 0.25:
                    continue
                price = rng.choice([100, 101, 99, 250])
                rows.append(row(city, d, lid, price, 50))
                if rng.random() < 0.1:
                    later = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(1, 0))
                    rows.append(row(city, d, lid, price + 1, 50, crawled=later))
    snaps = frame(spark, rows)
    got = {(r["city"], r["snapshot_date"], r["listing_id"]): r["change_kind"]
           for r in C.daily_listing_changes(C.snapshot_diff(snaps)).collect()}
    assert got == brute_force(rows)
    kinds = list(got.values())
    assert kinds.count("added") > 0 and kinds.count("removed") > 0
