"""Reading HTML must not depend on how long a page is or how deep its elements nest."""

import datetime as dt

from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.functions import html as H
from estatetrack.operators.stats import current_districts


def _inner(spark, *pages):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    return [r[0] for r in df.orderBy("i").select(H.inner(F.col("html"), "div", cls_exact="a")).collect()]


def test_same_markup_on_short_long_and_deep_pages(spark):
    # Invented markup with an empty element written as <div/>.
    page = '<div class="a"><div/>x<div b="1"/>y</div>tail</div>'
    deep = '<div class="a">' + "<div>" * 20 + "<div/>x" + "</div>" * 20 + "</div>tail"
    short, long, nested = _inner(spark, page, page + " " * 300_000 + "<div>", deep)
    assert short == long == '<div/>x<div b="1"/>y'
    assert nested == "<div>" * 20 + "<div/>x" + "</div>" * 20


def test_latest_index_page_counts_even_without_districts(spark):
    # Invented index pages: the newer one lists no district.
    listed = '<div data-role="ershoufang"><a href="/ershoufang/east/">East</a></div>'
    rows = [(i, "https://aa.example.com/ershoufang/", dt.date(2026, 1, i), 1, dt.datetime(2026, 1, i), h)
            for i, h in ((1, listed), (2, '<div data-role="ershoufang"></div>'))]
    pages = spark.createDataFrame(rows, S.CRAWL_PAGES)
    assert current_districts(pages).count() == 0
    assert current_districts(pages.filter("fetch_id = 1")).count() == 1
