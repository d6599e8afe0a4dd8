"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every job reads the tables it needs with their declared schemas and returns a
DataFrame. Jobs that store results return what they stored, read back. They write
below out_dir, where a rerun replaces the days that it computes and leaves all
others; without out_dir they take a fresh folder in the shared checkpoint folder
(spark.checkpoint.dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.operators import audit as A
from estatetrack.operators import changes as C
from estatetrack.operators import coverage as Cv
from estatetrack.operators import departures as Dp
from estatetrack.operators import extract as X
from estatetrack.operators import frontier as Fr
from estatetrack.operators import geo as G
from estatetrack.operators import history as Hs
from estatetrack.operators import listings as L
from estatetrack.operators import model as M
from estatetrack.operators import report as R
from estatetrack.operators import stats as St
from estatetrack.operators import versions as V
from estatetrack.operators.snapshots import DAY, city_days, latest, scan_snapshot as _scan_snapshot
from estatetrack.operators.summary import summarize
from estatetrack.plans import backfill as B
from estatetrack.plans import catch_up as Cu
from estatetrack.plans import daily as D
from estatetrack.plans import restate as Rs
from estatetrack.session import checkpoint_root, new_work_dir, stage
from estatetrack.sources import sinks, tables
from estatetrack.sources.pages import scan_pages as _scan_pages
from estatetrack.streaming import change_feed as CF
from estatetrack.streaming import page_ingest as PI


def _pages(spark, d):
    return tables.crawl_pages(spark, d)


def _read_pages(spark, d):
    """The pages' labels and figures, read from the HTML once and stored."""
    checkpoint_root(spark)
    return stage(X.read_pages(_pages(spark, d)), "read-pages")


def _judged(spark, d):
    """The judged detail pages, read from the HTML once and stored."""
    checkpoint_root(spark)
    return stage(L.judged_details(_pages(spark, d)), "judged")


def _read_once(spark, d):
    """Both of these, stored after a single pass over the HTML."""
    checkpoint_root(spark)
    return L.parted(stage(X.read_pages(_pages(spark, d), details=True), "read-pages"))


def _snaps(spark, d):
    return tables.listing_snapshots(spark, d)


def _changes(spark, d):
    return C.snapshot_diff(_snaps(spark, d))


def _days_in(df: DataFrame) -> DataFrame:
    return df.select(*DAY).distinct()


# ------------------------------------------------------------------ pages

def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages labelled by kind, city, slug, band, page and listing ID from the URL."""
    return _scan_pages(_pages(spark, data_dir))


def extract_districts(spark, data_dir):
    return X.extract_districts(_pages(spark, data_dir))


def extract_result_counts(spark, data_dir):
    return X.extract_result_counts(_pages(spark, data_dir))


def extract_page_counts(spark, data_dir):
    return X.extract_page_counts(_pages(spark, data_dir))


def extract_listing_ids(spark, data_dir):
    return X.extract_listing_ids(_pages(spark, data_dir))


def extract_listing_header(spark, data_dir):
    return X.extract_listing_header(_pages(spark, data_dir))


def extract_base_attributes(spark, data_dir):
    return X.extract_base_attributes(_pages(spark, data_dir))


def extract_utility_flags(spark, data_dir):
    return X.extract_utility_flags(_pages(spark, data_dir))


def extract_transaction_attributes(spark, data_dir):
    return X.extract_transaction_attributes(_pages(spark, data_dir))


def extract_district_deals(spark, data_dir):
    return X.extract_district_deals(_pages(spark, data_dir))


def extract_market_counters(spark, data_dir):
    return X.extract_market_counters(_pages(spark, data_dir))


def validate_listings(spark, data_dir):
    return L.validate_listings(_pages(spark, data_dir))


def rejected_pages(spark, data_dir):
    """Quarantine: every stored detail page that failed a check, with its reason, URL and fetch time."""
    return L.rejected_pages(_judged(spark, data_dir))


def build_listings(spark, data_dir):
    return L.build_listings(*_read_once(spark, data_dir)).drop("fetched_at")


def conform_types(spark, data_dir):
    return L.conform_types(build_listings(spark, data_dir))


def snapshot_from_pages(spark, data_dir, out_dir=None):
    """Typed snapshot of every crawl day, stored by city and day with rejected pages quarantined."""
    checkpoint_root(spark)
    out = out_dir or new_work_dir(spark, "snapshot_from_pages")
    read, judged = _read_once(spark, data_dir)
    scope = stage(_days_in(read.filter(F.col("city").isNotNull())), "scope")
    sinks.replace_partitions(L.rejected_pages(judged), f"{out}/rejected_pages", scope)
    return D.write_snapshot(L.snapshot_from_pages(read, judged), f"{out}/snapshots", scope)


# ------------------------------------------------------------------ frontier

def nonempty_slices(spark, data_dir):
    return Fr.nonempty_slices(_read_pages(spark, data_dir))


def band_frontier(spark, data_dir):
    return Fr.band_frontier(_read_pages(spark, data_dir))


def page_frontier(spark, data_dir):
    return Fr.page_frontier(_read_pages(spark, data_dir))


def detail_frontier(spark, data_dir):
    return Fr.detail_frontier(_read_pages(spark, data_dir))


def dedupe_listing_ids(spark, data_dir):
    return Fr.dedupe_listing_ids(_read_pages(spark, data_dir))


def union_batches(spark, data_dir):
    return Fr.union_batches(_read_pages(spark, data_dir))


def merge_retries(spark, data_dir):
    return Fr.merge_retries(_pages(spark, data_dir))


def crawl_frontier(spark, data_dir):
    return Fr.crawl_frontier(_read_pages(spark, data_dir))


def retry_set(spark, data_dir):
    read, judged = _read_once(spark, data_dir)
    return Cv.retry_set(read, latest(_snaps(spark, data_dir)), tables.cities(spark, data_dir),
                        tables.geocode_responses(spark, data_dir), judged)


def listing_id_roundtrip(spark, data_dir, out_dir=None):
    """Stage each day's deduplicated IDs as text, one per line, and read them back as integers."""
    out = (out_dir or new_work_dir(spark, "listing_ids")) + "/ids"
    ids = Fr.dedupe_listing_ids(_pages(spark, data_dir))
    ids.select(F.col("listing_id").cast("string").alias("value"), *DAY) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DAY).text(out)
    back = spark.read.schema("value string, city string, snapshot_date date").option("basePath", out).text(out)
    return back.select(*DAY, F.col("value").try_cast("bigint").alias("listing_id")) \
        .filter(F.col("listing_id").isNotNull())


def crawl_coverage(spark, data_dir):
    return Cv.crawl_coverage(_read_pages(spark, data_dir))


def parse_coverage(spark, data_dir):
    """Listed against parsed listings per city and day."""
    return Cv.parse_coverage(*_read_once(spark, data_dir))


def fetch_health(spark, data_dir):
    return Cv.fetch_health(_pages(spark, data_dir))


# ------------------------------------------------------------------ snapshots and changes

def scan_snapshot(spark, data_dir):
    return _scan_snapshot(_snaps(spark, data_dir))


def write_snapshot(spark, data_dir, out_dir=None):
    """Store every city and day's snapshot partitioned by city and day and read it back."""
    checkpoint_root(spark)
    snaps = _snaps(spark, data_dir)
    snapshot = latest(snaps).select(*S.SNAPSHOT_COLUMNS)
    return D.write_snapshot(snapshot, (out_dir or new_work_dir(spark, "write_snapshot")) + "/snapshots", _days_in(snaps))


def daily_listing_changes(spark, data_dir, out_dir=None):
    """Added, removed, cheaper and dearer listings of every compared city and day, also stored as four sets."""
    checkpoint_root(spark)
    snaps = _snaps(spark, data_dir)
    changes = stage(C.snapshot_diff(snaps), "changes")
    out = out_dir or new_work_dir(spark, "daily_listing_changes")
    compared = city_days(snaps).filter("has_prev").select(*DAY)
    D.write_change_sets(changes, D.tables(out), compared)
    return C.daily_listing_changes(changes)


def _stored_set(spark, data_dir, select, out_dir=None):
    """One change set, written by city and day and read back."""
    checkpoint_root(spark)
    found = select(_changes(spark, data_dir))
    path = out_dir or new_work_dir(spark, select.__name__)
    compared = city_days(_snaps(spark, data_dir)).filter("has_prev").select(*DAY)
    sinks.replace_partitions(found, path, compared)
    return sinks.read_partitioned(spark, path, found.schema).select(*found.columns)


def added_listings(spark, data_dir, out_dir=None):
    return _stored_set(spark, data_dir, C.added_listings, out_dir)


def removed_listings(spark, data_dir, out_dir=None):
    return _stored_set(spark, data_dir, C.removed_listings, out_dir)


def retained_listings(spark, data_dir):
    return C.retained_listings(_changes(spark, data_dir))


def price_drops(spark, data_dir, out_dir=None):
    return _stored_set(spark, data_dir, C.price_drops, out_dir)


def price_rises(spark, data_dir, out_dir=None):
    return _stored_set(spark, data_dir, C.price_rises, out_dir)


def change_counts(spark, data_dir):
    snaps = _snaps(spark, data_dir)
    return C.change_counts(snaps, C.snapshot_diff(snaps))


def mean_change_pct(spark, data_dir):
    snaps = _snaps(spark, data_dir)
    return C.mean_change_pct(snaps, C.snapshot_diff(snaps))


def city_avg_price(spark, data_dir):
    return St.city_avg_price(latest(_snaps(spark, data_dir)))


def district_avg_price(spark, data_dir, out_dir=None):
    """Area-weighted price of every indexed district per city and day, also stored in long form."""
    checkpoint_root(spark)
    snaps = _snaps(spark, data_dir)
    prices = St.district_avg_price(latest(snaps), St.current_districts(_pages(spark, data_dir)))
    out = (out_dir or new_work_dir(spark, "district_prices")) + "/district_prices"
    sinks.replace_partitions(prices, out, _days_in(snaps))
    return sinks.read_partitioned(spark, out, prices.schema).select(*prices.columns)


def city_deals(spark, data_dir):
    return St.city_deals(_read_pages(spark, data_dir))


def district_price_pivot(spark, data_dir):
    """District prices of the first city (by code) spread into one column per indexed district."""
    snaps = _snaps(spark, data_dir)
    prices = St.district_avg_price(latest(snaps), St.current_districts(_pages(spark, data_dir)))
    first = prices.agg(F.min("city")).first()[0]
    return St.district_price_pivot(prices, first)


def community_avg_price(spark, data_dir):
    return St.community_avg_price(latest(_snaps(spark, data_dir)))


def listing_lifecycle(spark, data_dir):
    snaps = _snaps(spark, data_dir)
    return St.listing_lifecycle(latest(snaps), C.snapshot_diff(snaps))


def relisted_listings(spark, data_dir):
    snaps = _snaps(spark, data_dir)
    return St.relisted_listings(latest(snaps), snaps)


def snapshot_key_conflicts(spark, data_dir):
    return St.snapshot_key_conflicts(_snaps(spark, data_dir))


def listing_versions(spark, data_dir):
    """The daily snapshots as one row per listing and span of days without a change, stored as a table."""
    return stage(V.listing_versions(_snaps(spark, data_dir)), "listing_versions")


def listing_price_history(spark, data_dir):
    return V.listing_price_history(latest(_snaps(spark, data_dir)))


def restate_history(spark, data_dir, out_dir=None):
    """Figures published before late crawls changed their snapshots, as published and as they are now."""
    checkpoint_root(spark)
    snaps, history = _snaps(spark, data_dir), (out_dir or new_work_dir(spark, "restated")) + "/published_figures"
    Rs.publish_figures(snaps, history)
    return Rs.restate_history(snaps, history)


def time_on_market(spark, data_dir):
    """Days online and price change of the homes that left the site, per city and district."""
    return Dp.time_on_market(stage(latest(_snaps(spark, data_dir)).select("city", "snapshot_date", "listing_id", "district", "listed_on", "total_price"), "listing-days"))


def reextraction_audit(spark, data_dir):
    """Every listing or value of the stored snapshots that differs from what the kept pages say."""
    pages = tables.all_pages(spark, data_dir)
    checkpoint_root(spark)
    read, judged = L.parted(stage(X.read_pages(pages, details=True), "read-pages"))
    return A.reextraction_audit(read, _snaps(spark, data_dir), L.snapshot_from_pages(read, judged))


def city_price_index(spark, data_dir):
    snaps = _snaps(spark, data_dir)
    return St.city_price_index(snaps, C.snapshot_diff(snaps))


def approx_distinct_listings(spark, data_dir):
    return St.approx_distinct_listings(_snaps(spark, data_dir))


def approx_unit_price_quantiles(spark, data_dir):
    return St.approx_unit_price_quantiles(latest(_snaps(spark, data_dir)))


def listing_price_model(spark, data_dir):
    return M.listing_price_model(latest(_snaps(spark, data_dir)))


# ------------------------------------------------------------------ summary, history, report

def _daily_summary(spark, data_dir, changes=None):
    """The summary of every city and day; changes: the compared snapshots, when already stored."""
    snaps = _snaps(spark, data_dir)
    pages = _read_pages(spark, data_dir)
    days = city_days(snaps).select(*DAY, "has_prev")
    changes = changes if changes is not None else C.snapshot_diff(snaps)
    return summarize(days, latest(snaps), changes, St.city_deals(pages),
                     X.extract_market_counters(pages))


def daily_summary(spark, data_dir, out_dir=None):
    """One row of market figures per city and day, stored by city and day."""
    checkpoint_root(spark)
    summary = _daily_summary(spark, data_dir)
    out = (out_dir or new_work_dir(spark, "daily_summary")) + "/daily_summary"
    sinks.replace_partitions(summary, out, _days_in(_snaps(spark, data_dir)))
    return sinks.read_partitioned(spark, out, S.SUMMARY).select(*S.SUMMARY_COLUMNS)


def _appended(spark, data_dir):
    return Hs.summary_history_append(tables.summary_history(spark, data_dir), _daily_summary(spark, data_dir))


def summary_history_append(spark, data_dir, out_dir=None):
    """The stored history extended with the computed daily rows, stored one partition per city and day."""
    checkpoint_root(spark)
    appended = stage(_appended(spark, data_dir), "appended")
    out = (out_dir or new_work_dir(spark, "summary_history")) + "/summary_history"
    D.append_history(appended, out, _days_in(_snaps(spark, data_dir)))
    return sinks.read_partitioned(spark, out, S.SUMMARY).select(*S.SUMMARY_COLUMNS)


def summary_history_typed(spark, data_dir):
    return Hs.summary_history_typed(tables.summary_history(spark, data_dir))


def history_district_prices(spark, data_dir):
    return Hs.history_district_prices(tables.summary_history(spark, data_dir))


def city_trend(spark, data_dir):
    return Hs.city_trend(_appended(spark, data_dir))


def district_trend(spark, data_dir):
    current = stage(St.current_districts(_pages(spark, data_dir)), "current-districts")
    fresh = St.district_avg_price(latest(_snaps(spark, data_dir)), current)
    return Hs.district_trend(Hs.history_district_prices(tables.summary_history(spark, data_dir)), fresh, current)


def district_deals_trend(spark, data_dir):
    """Yesterday's deals of every indexed district over all crawl days."""
    checkpoint_root(spark)
    return Hs.district_deals_trend(stage(X.read_pages(tables.all_pages(spark, data_dir)), "read-pages"))


def latest_summary(spark, data_dir):
    return Hs.latest_per_city(_appended(spark, data_dir))


def daily_digest(spark, data_dir):
    return R.daily_digest(_appended(spark, data_dir))


def latest_digest(spark, data_dir, out_dir=None):
    """Digest of each city's newest history row, stored for the mailer."""
    checkpoint_root(spark)
    digests = R.latest_digest(_appended(spark, data_dir))
    out = (out_dir or new_work_dir(spark, "digests")) + "/digests"
    sinks.replace_partitions(digests, out)
    return sinks.read_partitioned(spark, out, digests.schema).select(*digests.columns)


def history_gaps(spark, data_dir):
    return Hs.history_gaps(tables.summary_history(spark, data_dir), _snaps(spark, data_dir))


# ------------------------------------------------------------------ geocoding

def extract_coordinates(spark, data_dir):
    return G.extract_coordinates(tables.geocode_responses(spark, data_dir))


def geocode_dimension(spark, data_dir, out_dir=None):
    """Address-to-coordinates table, stored whole in place of the earlier version."""
    checkpoint_root(spark)
    dim = G.geocode_dimension(tables.geocode_responses(spark, data_dir))
    out = (out_dir or new_work_dir(spark, "geocodes")) + "/geocodes"
    sinks.publish(dim, out)
    return sinks.read_published(spark, out, dim.schema)


def geocode_addresses(spark, data_dir):
    return G.geocode_addresses(latest(_snaps(spark, data_dir)), tables.cities(spark, data_dir))


def attach_coordinates(spark, data_dir, out_dir=None):
    """Every snapshot row with its address's coordinates, stored beside the plain snapshot."""
    checkpoint_root(spark)
    snaps = _snaps(spark, data_dir)
    enriched = G.attach_coordinates(latest(snaps), tables.cities(spark, data_dir),
                                    G.geocode_dimension(tables.geocode_responses(spark, data_dir)))
    out = (out_dir or new_work_dir(spark, "snapshots_geo")) + "/snapshots_geo"
    sinks.replace_partitions(enriched, out, _days_in(snaps))
    return sinks.read_partitioned(spark, out, enriched.schema).select(*enriched.columns)


def resolve_city(spark, data_dir):
    return G.resolve_city(tables.geocode_responses(spark, data_dir), tables.cities(spark, data_dir))


# ------------------------------------------------------------------ stored results and runs

def write_results(spark, data_dir, out_dir=None):
    """Store the four change sets and the summary by city and day, with CSV copies; count what was written."""
    checkpoint_root(spark)
    snaps = _snaps(spark, data_dir)
    changes = stage(C.snapshot_diff(snaps), "changes")
    out = out_dir or new_work_dir(spark, "results")
    paths = D.tables(out)
    compared = stage(city_days(snaps).filter("has_prev").select(*DAY), "compared")
    D.write_change_sets(changes, paths, compared)
    summary = _daily_summary(spark, data_dir, changes)
    sinks.replace_partitions(summary, paths["daily_summary"], _days_in(snaps))
    counts = []
    for kind, name in D.CHANGE_SETS.items():
        stored = sinks.read_partitioned(spark, paths[name], D.change_set_schema(kind))
        sinks.replace_partitions(stored, f"{out}/csv/{name}", compared, kind="csv")
        per_day = stored.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(compared.join(per_day, DAY, "left").select(
            *DAY, F.lit(name.replace("_listings", "").replace("price_", "")).alias("result"),
            F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")))
    stored = sinks.read_partitioned(spark, paths["daily_summary"], S.SUMMARY)
    sinks.replace_partitions(stored, f"{out}/csv/daily_summary", _days_in(snaps), kind="csv")
    counts.append(stored.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n_rows")).select(
        *DAY, F.lit("summary").alias("result"), "n_rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.select(F.col("city").cast("string"), F.col("snapshot_date").cast("date"), "result", "n_rows")


def daily_run(spark, data_dir, out_dir=None):
    """One crawl day end to end: the latest day of the page table against the stored snapshots."""
    return D.daily_run(spark, _pages(spark, data_dir), _snaps(spark, data_dir),
                       tables.summary_history(spark, data_dir), out_dir or new_work_dir(spark, "daily_run"))


def daily_run_restart(spark, data_dir, out_dir=None):
    """The daily run done again over the tables that an earlier run of the day left, finished or not."""
    checkpoint_root(spark)
    out = out_dir or new_work_dir(spark, "daily_run_restart")
    pages, snaps = _pages(spark, data_dir), _snaps(spark, data_dir)
    history = tables.summary_history(spark, data_dir)
    day = D.latest_crawl_day(pages)
    D.daily_run(spark, pages, snaps, history, out, day)
    return D.daily_run(spark, pages, snaps, history, out, day)


def _catch_up(spark, data_dir, out, pages=None):
    """Run every crawl day; pages: all stored pages, when already read."""
    return Cu.catch_up_runs(spark, pages or tables.all_pages(spark, data_dir), _snaps(spark, data_dir), tables.summary_history(spark, data_dir),
                            tables.cities(spark, data_dir), out)


def catch_up_runs(spark, data_dir, out_dir=None):
    """The daily run of every crawl day in order, each comparing with what the run before it stored."""
    return _catch_up(spark, data_dir, out_dir or new_work_dir(spark, "catch_up"))


def run_history_charts(spark, data_dir, out_dir=None):
    """The series of the history charts, read from what the daily runs stored."""
    out = out_dir or new_work_dir(spark, "catch_up")
    checkpoint_root(spark)
    pages = stage(X.read_pages(tables.all_pages(spark, data_dir), details=True), "read-pages")
    _catch_up(spark, data_dir, out, pages)
    return Cu.run_history_charts(spark, pages, tables.summary_history(spark, data_dir), tables.cities(spark, data_dir), out)


def reextract_backfill(spark, data_dir, out_dir=None):
    return B.reextract_backfill(spark, _pages(spark, data_dir), out_dir or new_work_dir(spark, "backfill"))


def streaming_page_ingest(spark, data_dir, out_dir=None):
    """Ingest the page table as a stream to the end and return the stored snapshot."""
    checkpoint_root(spark)
    return PI.run_to_end(spark, tables.stream_path(data_dir, "crawl_pages"), out_dir or new_work_dir(spark, "page_ingest"))


def streaming_change_feed(spark, data_dir, out_dir=None):
    """Feed the stored snapshot rows as a stream to the end and return the stored change sets."""
    checkpoint_root(spark)
    return CF.run_to_end(spark, tables.stream_path(data_dir, "listing_snapshots"), out_dir or new_work_dir(spark, "change_feed"))
