"""Extraction jobs: read the site's figures out of stored pages.

Each job labels pages by URL, extracts its fields from every stored copy (a narrow
projection), and only then picks, per page, the first attempt that returned HTML.
The HTML never crosses a shuffle.

Jobs that need several of these figures first call read_pages, which reads all of
them in one pass over the HTML, and store its narrow rows. Every function here
takes such rows in place of pages; those on detail pages need their fields among them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatetrack.functions import html as H
from estatetrack.functions.details import BASE, FIELDS, HEADER, TRANSACTION, UTILITIES, fields
from estatetrack.functions.figures import figures
from estatetrack.functions.text import digits_only, to_int, to_long
from estatetrack.sources.pages import first_attempt, label, of_kind

PAGE_KEY = ["city", "snapshot_date"]
_FETCH = ["fetch_id", "attempt"]


def _fetched(pages: DataFrame, kind: str) -> DataFrame:
    return of_kind(pages, kind).filter("fetch_ok")


READINGS = ["links", "advertised", "total_pages", "hrefs", "deals", "nums"]


def _reading(pages: DataFrame, name: str) -> F.Column:
    """One of READINGS: stored already, or read from the HTML."""
    return F.col(name) if name in pages.columns else _figure(figures(F.col("page_kind"), F.col("html")), name)


def _figure(found: F.Column, name: str) -> F.Column:
    return _total_pages(found["pager"]) if name == "total_pages" else found[name]


def read_pages(pages: DataFrame, details: bool = False) -> DataFrame:
    """Every stored page's labels and what its HTML says, without the HTML.

    details: add the reject reason and text fields of detail pages, found in the same pass.
    """
    if "html" not in pages.columns:  # read already
        return pages
    read, found = label(pages), {"_found": figures(F.col("page_kind"), F.col("html"))}
    if details:
        found["_fields"] = fields(F.when(F.col("page_kind") == "detail", F.col("html")))
    columns = [_figure(F.col("_found"), name).alias(name) for name in READINGS] + (_field_columns("_fields") if details else [])
    return read.select("*", *[c.alias(name) for name, c in found.items()]).select("*", *columns).drop("html", *found)


# ---------------------------------------------------------------- index page

def index_rows(pages: DataFrame) -> DataFrame:
    """Per stored index page: the kept district links as (href, inner) pairs, in document order."""
    return _fetched(pages, "index").select(*PAGE_KEY, *_FETCH, _reading(pages, "links").alias("links"))


def districts_from(rows: DataFrame) -> DataFrame:
    """Districts of the first fetched index page of each city and day."""
    chosen = first_attempt(rows, PAGE_KEY)
    out = chosen.select(*PAGE_KEY, F.posexplode("links").alias("pos", "a"))
    href = F.replace(F.col("a.href"), F.lit("/ershoufang/"), F.lit(""))
    return out.select(
        *PAGE_KEY,
        (F.col("pos") + 1).cast("int").alias("position"),
        href.substr(F.lit(1), F.length(href) - 1).alias("district_slug"),
        H.stripped_text(F.col("a.inner")).alias("district"),
    )


def extract_districts(pages: DataFrame) -> DataFrame:
    """Districts of each city's index page in page order, with URL slug and name."""
    return districts_from(index_rows(pages))


# ---------------------------------------------------------------- district and band pages

def _per_page(rows: DataFrame, keys: list[str], value: F.Column, name: str, default) -> DataFrame:
    """One row per key: value from the first fetched copy, default when no copy has HTML."""
    fetched = F.col("fetch_ok")
    picked = first_attempt(rows.select(*keys, *_FETCH, fetched.alias("_ok"), F.when(fetched, value).alias(name)),
                           keys, usable=F.col("_ok"), keep_unusable=True)
    out = F.when(F.col("_usable"), F.col(name))
    if default is not None:
        out = F.coalesce(out, default)
    return picked.select(*keys, out.alias(name))


def extract_result_counts(pages: DataFrame) -> DataFrame:
    """Advertised listing count of every district and price-band page; 0 when unreadable."""
    slices = of_kind(pages, "district").unionByName(of_kind(pages, "band"))
    slices = slices.withColumn("band", F.when(F.col("page_kind") == "band", F.col("band")))
    keys = [*PAGE_KEY, "district_slug", "band"]
    return _per_page(slices, keys, _reading(pages, "advertised"), "advertised", F.lit(0).cast("bigint"))


def _total_pages(data: F.Column) -> F.Column:
    """The number of pages in a pager's JSON."""
    raw = F.get_json_object(data, "$.totalPage")
    total = F.from_json(data, "totalPage BIGINT", {"mode": "PERMISSIVE"})["totalPage"]
    return F.when(raw.rlike(r"^-?[0-9]+\z"), total.try_cast("int"))


def extract_page_counts(pages: DataFrame) -> DataFrame:
    """Number of list pages of each price band from the pager's JSON; null when unreadable."""
    return _per_page(of_kind(pages, "band"), [*PAGE_KEY, "district_slug", "band"], _reading(pages, "total_pages"), "total_pages", None)


# ---------------------------------------------------------------- list pages

LIST_KEY = [*PAGE_KEY, "district_slug", "band", "page_no"]


def list_rows(pages: DataFrame) -> DataFrame:
    """Per stored list page: the hrefs of its items in document order."""
    lists = _fetched(pages, "list")
    return lists.select(*LIST_KEY, *_FETCH, _reading(pages, "hrefs").alias("hrefs"))


def listing_ids_from(rows: DataFrame) -> DataFrame:
    """Items of the first fetched copy of each list page, with position and parsed ID."""
    chosen = first_attempt(rows, LIST_KEY).drop(*_FETCH)
    out = chosen.select(*LIST_KEY, F.posexplode("hrefs").alias("pos", "href"))
    digits = digits_only(F.col("href"))
    lid = F.when((F.length(digits) >= 1) & (F.length(digits) <= 18), digits.cast("bigint"))
    return out.select(*LIST_KEY, (F.col("pos") + 1).cast("int").alias("pos"), "href", lid.alias("listing_id"))


def extract_listing_ids(pages: DataFrame) -> DataFrame:
    """Every listing ID shown on each list page with its position, repeats kept."""
    return listing_ids_from(list_rows(pages))


# ---------------------------------------------------------------- detail pages

def detail_fields(df: DataFrame) -> DataFrame:
    """Add the detail page's reject reason and text fields as columns, all found in one reading of the page."""
    if "reject_reason" in df.columns:  # read already
        return df
    return df.withColumn("_fields", fields(F.col("html"))).select(*df.columns, *_field_columns("_fields"))


def _field_columns(found: str) -> list[F.Column]:
    return [to_int(F.col(found)[n]).alias(n) if n == "total_floors" else F.col(found)[n].alias(n) for n in FIELDS]


def _detail_extract(pages: DataFrame, names: Iterable[str]) -> DataFrame:
    keys = [*PAGE_KEY, "listing_id"]
    rows = detail_fields(_fetched(pages, "detail")).select(*keys, *_FETCH, *names)
    return first_attempt(rows, keys).drop(*_FETCH)


def extract_listing_header(pages: DataFrame) -> DataFrame:
    """Total price, unit price, layout, community, district and subarea of each detail page, as text."""
    return _detail_extract(pages, HEADER)


def extract_base_attributes(pages: DataFrame) -> DataFrame:
    """Floor, storeys, areas and labelled fields of each detail page's basic-attributes block."""
    return _detail_extract(pages, BASE)


def extract_utility_flags(pages: DataFrame) -> DataFrame:
    """Commercial or residential water and power of each detail page."""
    return _detail_extract(pages, UTILITIES)


def extract_transaction_attributes(pages: DataFrame) -> DataFrame:
    """Listing date, ownership, usage, holding period, title sharing and mortgage of each detail page."""
    return _detail_extract(pages, TRANSACTION)


# ---------------------------------------------------------------- market pages

def extract_district_deals(pages: DataFrame) -> DataFrame:
    """Yesterday's deals from each district market page; missing or unknown counts 0."""
    return _per_page(of_kind(pages, "district_market"), [*PAGE_KEY, "district_slug"], _reading(pages, "deals"), "deals", F.lit(0).cast("bigint"))


def extract_market_counters(pages: DataFrame) -> DataFrame:
    """The site's new-listing, new-customer and viewing counters from each city market page."""
    got = _per_page(of_kind(pages, "city_market"), PAGE_KEY, _reading(pages, "nums"), "nums", None)
    counters = [to_long(F.get(F.col("nums"), i)) for i in range(3)]
    return got.select(
        *PAGE_KEY,
        counters[0].alias("site_new_listings"),
        counters[1].alias("site_new_customers"),
        counters[2].alias("site_viewings"),
    )
