"""What keeps the jobs' work in step with their tables: pages read once, nothing held or compared twice."""

from pyspark.sql import functions as F

from estatetrack import jobs
from estatetrack.functions import html as H
from estatetrack.functions.details import BLOCKS, page_blocks
from estatetrack.functions.figures import figures
from estatetrack.operators import changes, extract, listings, stats
from estatetrack.sources import tables
from estatetrack.sources.pages import first_attempt
from estatetrack.streaming import page_ingest

# Made up for the test: single quotes, deep nesting, an empty element, a class name in text, markup in a comment.
PAGE = """<!-- <span class="total">1</span> --><p>total room</p><span class='big total'> 482 </span>
<div class="room"><div/><div class="mainInfo"></div></div><div class="areaName"><a href="/x">茆&amp;柘</a>&nbsp;<a>　溪 </a></div>
<div id="i" class="newwrap baseinform">""" + "<div>" * 9 + '<div class="base">层<br>\n2</div>' + "</div>" * 9 + "</div><div>late</div>"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detail_blocks_equal_single_searches(spark):
    found = dict(zip(BLOCKS, page_blocks(PAGE)))
    page = H.clean(F.col("html"))
    info = H.inner(page, "div", cls_exact="newwrap baseinform")
    one = spark.createDataFrame([(PAGE,)], "html string").select(
        info.alias("_info"), H.stripped_text(H.inner(page, "span", cls_token="total")).alias("_total"),
        H.stripped_text(H.inner(H.inner(page, "div", cls_token="room"), "div", cls_token="mainInfo")).alias("_layout"),
        H.text(H.inner(info, "div", cls_token="base")).alias("_base"), H.text(H.inner(info, "div", cls_token="transaction")).alias("_trans"),
    ).first().asDict()
    assert one == {name: found[name] for name in one}
    assert (found["_total"], found["_layout"], found["_district"], found["_subarea"]) == ("482", "", "茆&柘", "溪")


def test_detail_pages_are_read_once(spark, data_root):
    plan = _plan(listings.judged_details(tables.crawl_pages(spark, f"{data_root}/sf0.001")))
    assert plan.count("ArrowEvalPython") == 1 and "script" not in plan


def test_fields_of_detail_pages_need_no_string_expressions(spark, data_root):
    plan = _plan(listings.judged_details(tables.crawl_pages(spark, f"{data_root}/sf0.001")))
    assert "建筑面积" not in plan and "商水" not in plan


def test_snapshot_reads_other_pages_once(spark, data_root, monkeypatch):
    readings = []
    monkeypatch.setattr(extract, "figures", lambda *columns: readings.append(1) or figures(*columns))
    jobs.build_listings(spark, f"{data_root}/sf0.001")
    assert len(readings) == 1


def test_all_kinds_of_pages_are_read_in_one_pass(spark, data_root):
    plan = _plan(extract.read_pages(tables.crawl_pages(spark, f"{data_root}/sf0.001"), details=True))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_choice_among_retries_shuffles_only_what_is_read(spark):
    pages = spark.createDataFrame([(1, 2, 7, "b"), (1, 1, 9, "a"), (2, 1, 3, None), (None, 1, 4, "c"), (None, 1, 5, "d")], "k int, attempt int, fetch_id int, words string")
    chosen = first_attempt(pages, ["k"], usable=F.col("words").isNotNull(), keep_unusable=True)
    assert {(r.k, r.fetch_id, r.words) for r in chosen.collect()} == {(1, 9, "a"), (2, 3, None), (None, 4, "c")}
    shuffled = [line for line in _plan(first_attempt(pages, ["k"]).select("k")).splitlines() if "Project" in line or "Aggregate" in line]
    assert shuffled and not any("words" in line for line in shuffled)


def test_other_pages_are_read_once(spark, data_root):
    plan = _plan(extract.read_pages(tables.crawl_pages(spark, f"{data_root}/sf0.001")))
    assert plan.count("ArrowEvalPython") == 1 and "script" not in plan


def test_figures_of_nested_and_damaged_pages(spark):
    # Made up for the test: an item without a title, one never closed, a number too large, JSON in single quotes.
    items = """<li class="x clear"><ul><li>a</li></ul><div class="title"><a class="t" href='/1.html?a=1&amp;b=2'>b</a></div></li>
<!-- <li class="clear"></li> --><li class="clear"><p><a href="/2.html">c</a></p></li><li class="clear"><div class="title"><a>d"""
    band = """<h2 class="total fl">共<span> 0012　</span></h2><div class="page-box house-lst-page-box" page-data='{"totalPage":7,"curPage":1}'></div>"""
    pages = [("ershoufang/aa/pg1p2", items), ("ershoufang/aa/p2", band), ("ershoufang/aa", '<h2 class="total fl"><span>99999999999999999999</span></h2>'),
             ("fangjia", '<div class="box-l-b"><div class="num">1<div>2</div></div><div class="num"> x </div></div><div class="num">3</div>'),
             ("ershoufang/", '<h3 data-role="ershoufang"></h3><ul data-role="ershoufang"><li><a href="/ershoufang/aa/">e</a></li></ul><a href="/ershoufang/bb/">f</a>'),
             ("ershoufang/", '<ul data-role="ershoufang"><li><a href="/ershoufang/aa/">e</a><a href="/x/">f</a></li></ul><a href="/ershoufang/bb/">g</a>'),
             ("fangjia/aa", '<div class="item item-1-2"><div class="num"><span>1 2</span></div></div>'), ("fangjia/aa", None)]
    rows = spark.createDataFrame([(i, f"https://yb.example.com/{path}", html) for i, (path, html) in enumerate(pages)], "i int, url string, html string")
    found = [tuple(r[n] for n in extract.READINGS) for r in extract.read_pages(rows).orderBy("i").collect()]
    assert found == [
        (None, None, None, ["/1.html?a=1&b=2", None, None], None, None), (None, 12, 7, None, None, None), (None, 0, None, None, None, None),
        (None, None, None, None, None, ["12", "x"]), (None, None, None, None, None, None), ([("/ershoufang/aa/", "e")], None, None, None, None, None),
        (None, None, None, None, 12, None), (None,) * 6]


def test_page_stream_caches_no_html(spark, data_root, workdir, monkeypatch):
    plans, stage = [], page_ingest.stage
    monkeypatch.setattr(page_ingest, "stage", lambda df, name: plans.append(_plan(df)) or stage(df, name))
    page_ingest.process_batch(tables.crawl_pages(spark, f"{data_root}/sf0.001"), 0, workdir + "/out")
    assert plans and not any("InMemoryTableScan" in p for p in plans)


def test_results_compare_snapshots_once(spark, data_root, monkeypatch):
    calls, diff = [], changes.snapshot_diff
    monkeypatch.setattr(changes, "snapshot_diff", lambda snaps: calls.append(1) or diff(snaps))
    jobs.write_results(spark, f"{data_root}/sf0.001")
    assert len(calls) == 1


def test_key_conflicts_hold_no_whole_rows(spark, data_root):
    snaps = tables.listing_snapshots(spark, f"{data_root}/sf0.001").limit(1).withColumn("heating", F.lit("x")).withColumn("decoration", F.lit(None).cast("string"))
    swapped = snaps.withColumn("heating", F.lit(None).cast("string")).withColumn("decoration", F.lit("x"))
    found = stats.snapshot_key_conflicts(snaps.unionAll(snaps).unionAll(swapped))
    row = found.first()
    assert (row["n_rows"], row["n_distinct_rows"], row["n_prices"]) == (3, 2, 1)
    assert not any("community" in line for line in _plan(found).splitlines() if "HashAggregate" in line)
