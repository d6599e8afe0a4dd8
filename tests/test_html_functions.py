"""Element lookup, text and attribute helpers on small hand-written markup."""

from pyspark.sql import functions as F

from estatetrack.functions import html as H
from estatetrack.functions import text as T


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "h string").select(expr(F.col("h")).alias("v")).first()["v"]


def test_nested_same_tag_extent(spark):
    page = '<div class="a"><div class="b">x</div>y<div>z</div></div><div class="a">late</div>'
    assert one(spark, page, lambda h: H.inner(h, "div", cls_token="a")) == '<div class="b">x</div>y<div>z</div>'


def test_deep_nesting_beyond_single_pass_pattern(spark):
    depth = H.BALANCED_DEPTH + 3
    page = '<div class="outer">' + "<div>" * depth + "core" + "</div>" * depth + "</div>tail"
    got = one(spark, page, lambda h: H.inner(h, "div", cls_token="outer"))
    assert got == "<div>" * depth + "core" + "</div>" * depth


def test_class_token_versus_exact(spark):
    page = '<h2 class="total fl extra"><span>1</span></h2><h2 class="total fl"><span>2</span></h2>'
    assert one(spark, page, lambda h: H.stripped_text(H.inner(h, "h2", cls_exact="total fl"))) == "2"
    assert one(spark, page, lambda h: H.stripped_text(H.inner(h, "h2", cls_token="fl"))) == "1"
    assert one(spark, '<div class="baseinform">x</div>', lambda h: H.inner(h, "div", cls_token="base")) is None


def test_missing_element_is_null(spark):
    assert one(spark, "<p>nothing</p>", lambda h: H.inner(h, "div", cls_token="x")) is None


def test_text_strips_tags_keeps_lines_and_decodes(spark):
    got = one(spark, "<li><span>A</span>&nbsp;b&amp;c\n<i>d</i></li>", H.text)
    assert got == "<li>".replace("<li>", "") + "A b&c\nd"


def test_attr_quotes(spark):
    assert one(spark, "<a href='/x/1.html' class=\"t\">", lambda h: H.attr(h, "href")) == "/x/1.html"
    assert one(spark, '<div page-data=\'{"totalPage":3}\'>', lambda h: H.attr(h, "page-data")) == '{"totalPage":3}'
    assert one(spark, "<a class=t>", lambda h: H.attr(h, "href")) is None


def test_comments_and_scripts_hold_no_elements(spark):
    page = '<!-- <span class="total">9</span> --><script>var s = "<span class=\\"total\\">8</span>";</script><span class="total">7</span>'
    assert one(spark, page, lambda h: H.stripped_text(H.inner(H.clean(h), "span", cls_token="total"))) == "7"


def test_strip_removes_ideographic_space(spark):
    assert one(spark, "　 花园 　", T.strip) == "花园"


def test_number_rule(spark):
    rows = spark.createDataFrame([("12",), ("-1.5",), ("1.",), (".5",), ("1e3",), ("nan",), ("12\n",)], "h string")
    got = [r["v"] for r in rows.select(T.is_number(F.col("h")).alias("v")).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_decimal_rounds_half_even(spark):
    rows = spark.createDataFrame([("12.345",), ("12.355",), ("99999999999.999",)], "h string")
    got = [r["v"] for r in rows.select(T.to_decimal(F.col("h"), 12, 2).alias("v")).collect()]
    assert [str(v) if v is not None else None for v in got] == ["12.34", "12.36", None]
