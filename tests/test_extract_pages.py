"""Extraction jobs on made-up pages and, against a DOM-based oracle, on the stored pages."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.operators import extract as X
from estatetrack.operators import listings as L
from estatetrack.sources import tables
from tests import dom_oracle

DAY = dt.date(2024, 1, 2)
HOST = "https://bj.example.com"

# Made-up pages in the site's markup.
DETAIL = """<html><head><script>var x = "<span class='total'>1</span>";</script></head><body>
<span class="total">799</span>
<div class="unitPrice"><span>79900<i>元/平米</i></span></div>
<div class="room"><div class="mainInfo">3室1厅</div></div>
<div class="communityName"><a href="#">示例花园　</a></div>
<div class="areaName"><a href="#">东城</a>&nbsp;<a href="#">和平里</a></div>
<div class="newwrap baseinform">
<div class="base"><div class="content"><ul>
<li><span>所在楼层</span>中楼层 (共18层)</li>
<li><span>建筑面积</span>100㎡</li>
<li><span>户型结构</span>平层</li>
<li><span>套内面积</span>暂无数据</li>
<li><span>建筑类型</span>板楼</li>
<li><span>房屋朝向</span>南 北</li>
<li><span>建筑结构</span>钢混结构</li>
<li><span>装修情况</span>精装</li>
<li><span>梯户比例</span>一梯两户</li>
<li><span>配备电梯</span>有</li>
<li><span>产权年限</span>70年</li>
<li><span>用电类型</span>商电</li>
<li><span>用水类型</span>商水 说明</li>
</ul></div></div>
<div class="transaction"><div class="content"><ul>
<li><span>挂牌时间</span>
<span>2023-12-01</span></li>
<li><span>交易权属</span>商品房</li>
<li><span>房屋用途</span>普通住宅</li>
<li><span>房屋年限</span>满五年</li>
<li><span>产权所属</span>非共有</li>
<li><span>抵押信息</span>
  <span>无抵押</span></li>
</ul></div></div>
</div></body></html>"""


def page(fetch_id, path, html, attempt=1):
    return (fetch_id, HOST + path, DAY, attempt, dt.datetime(2024, 1, 2, 9, 0, fetch_id % 60), html)


def detail_variants():
    return [
        page(1, "/ershoufang/101.html", DETAIL),
        page(2, "/ershoufang/102.html", None),
        page(3, "/ershoufang/103.html", DETAIL.replace('<span class="total">799', '<div class="icon-404 icon fl"></div><span class="total">799')),
        page(4, "/ershoufang/104.html", DETAIL.replace(">799<", ">暂无<")),
        page(5, "/ershoufang/105.html", DETAIL.replace("100㎡", "暂无数据")),
        page(6, "/ershoufang/106.html", DETAIL.replace('&nbsp;<a href="#">和平里</a>', "")),
        page(7, "/ershoufang/107.html", DETAIL.replace('<div class="transaction">', '<div class="deal">')),
        page(8, "/ershoufang/108.html", DETAIL.replace(" (共18层)", "")),
        # Attempt 1 failed, attempt 2 is valid.
        page(9, "/ershoufang/109.html", None, attempt=1),
        page(10, "/ershoufang/109.html", DETAIL.replace(">799<", ">650<"), attempt=2),
    ]


def test_reject_reasons(spark):
    pages = spark.createDataFrame(detail_variants(), S.CRAWL_PAGES)
    got = {r["fetch_id"]: r["reject_reason"] for r in L.validate_listings(pages).collect()}
    assert got == {1: None, 2: "fetch_failed", 3: "not_found", 4: "bad_price", 5: "bad_area",
                   6: "malformed", 7: "malformed", 8: "malformed", 9: "fetch_failed", 10: None}


def test_detail_fields(spark):
    pages = spark.createDataFrame([page(1, "/ershoufang/101.html", DETAIL)], S.CRAWL_PAGES)
    hdr = X.extract_listing_header(pages).first()
    assert (hdr["total_price"], hdr["unit_price"], hdr["layout"], hdr["community"], hdr["district"], hdr["subarea"]) == \
        ("799", "79900", "3室1厅", "示例花园", "东城", "和平里")
    base = X.extract_base_attributes(pages).first()
    assert base["floor_level"] == "中楼层" and base["total_floors"] == 18
    assert base["gross_area"] == "100" and base["inner_area"] is None and base["heating"] is None
    flags = X.extract_utility_flags(pages).first()
    assert (flags["water"], flags["electricity"]) == ("民水", "商电")
    tr = X.extract_transaction_attributes(pages).first()
    assert (tr["listed_on"], tr["mortgage"], tr["usage"]) == ("2023-12-01", "无抵押", "普通住宅")


def test_snapshot_from_pages_takes_first_valid_attempt_of_listed_ids(spark):
    index = '<div data-role="ershoufang"><div><a href="/ershoufang/dongcheng/">东城</a><a href="https://bj.example.com/ershoufang/rs/">不限</a></div></div><div data-role="ershoufang"><a href="/ershoufang/late/">x</a></div>'
    items = "".join(f'<li class="clear x"><div class="title"><a href="{HOST}/ershoufang/{i}.html?v=">t</a></div></li>' for i in (101, 109, 101, 105))
    listing = f'<ul>{items}</ul><div class="page-box house-lst-page-box" page-data=\'{{"totalPage":1}}\'></div>'
    rows = detail_variants() + [
        page(20, "/ershoufang/", index),
        page(21, "/ershoufang/dongcheng/pg1p2", listing),
        page(22, "/ershoufang/late/pg1p1", listing.replace("101.html", "102.html")),
        page(23, "/ershoufang/999.html", DETAIL),  # a detail page of an ID no list page shows
    ]
    pages = spark.createDataFrame(rows, S.CRAWL_PAGES)
    districts = [(r["position"], r["district_slug"], r["district"]) for r in X.extract_districts(pages).collect()]
    assert districts == [(1, "dongcheng", "东城")]
    ids = [(r["pos"], r["listing_id"]) for r in X.extract_listing_ids(pages).filter("district_slug = 'dongcheng'").orderBy("pos").collect()]
    assert ids == [(1, 101), (2, 109), (3, 101), (4, 105)]
    snap = {r["listing_id"]: r for r in L.snapshot_from_pages(pages).collect()}
    assert set(snap) == {101, 109}
    assert str(snap[109]["total_price"]) == "650.00" and str(snap[101]["gross_area"]) == "100.00"
    assert snap[101]["listed_on"] == dt.date(2023, 12, 1) and snap[101]["inner_area"] is None


FIELDS = ["total_price", "unit_price", "layout", "community", "district", "subarea", "floor_level", "total_floors",
          "gross_area", "inner_area", "layout_structure", "building_type", "orientation", "building_structure",
          "decoration", "elevator_ratio", "heating", "has_elevator", "tenure", "water", "electricity", "listed_on",
          "ownership_type", "usage", "holding_period", "title_sharing", "mortgage"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detail_extraction_matches_dom_oracle(spark, data_root, folder):
    path = f"{data_root.rstrip('/')}/{folder}"
    pages = tables.crawl_pages(spark, path)
    judged = L.judged_details(pages).filter(F.col("reject_reason").isNull() | (F.col("reject_reason") != "fetch_failed"))
    got = {r["fetch_id"]: r.asDict() for r in judged.collect()}
    raw = {r["fetch_id"]: r["html"] for r in pages.filter(F.col("html").isNotNull()).select("fetch_id", "url", "html").collect()
           if re.search(r"/ershoufang/[0-9]+\.html", r["url"])}
    assert set(got) == set(raw)
    for fid, html in raw.items():
        want = dom_oracle.detail_fields(html)
        have = {k: got[fid][k] for k in FIELDS}
        assert have == {k: want[k] for k in FIELDS}, fid
