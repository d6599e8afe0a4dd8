"""URL parsing and building for the site's page shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatetrack.functions.text import to_int, to_long

# Path shapes of the site's pages, case-sensitive, query string ignored.
INDEX_RE = r"^/ershoufang/\z"
DISTRICT_RE = r"^/ershoufang/([a-z]+)/?\z"
BAND_RE = r"^/ershoufang/([a-z]+)/p([0-9]+)\z"
LIST_RE = r"^/ershoufang/([a-z]+)/pg([0-9]+)p([0-9]+)\z"
DETAIL_RE = r"^/ershoufang/([0-9]+)\.html\z"
CITY_MARKET_RE = r"^/fangjia\z"
DISTRICT_MARKET_RE = r"^/fangjia/([a-z]+)/?\z"

PAGE_KINDS = ["index", "district", "band", "list", "detail", "city_market", "district_market"]


def city_of(url: Column) -> Column:
    """First label of the URL's host."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)", 1)
    label = F.substring_index(host, ".", 1)
    return F.when(label != "", label)


def path_of(url: Column) -> Column:
    """Path of the URL without query string or fragment."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


def _group(path: Column, pattern: str, idx: int) -> Column:
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, idx))


def page_fields(url: Column, path: Column | None = None) -> dict[str, Column]:
    """page_kind, city, district_slug, band, page_no and listing_id of a page URL."""
    path = path if path is not None else path_of(url)
    kind = (
        F.when(path.rlike(INDEX_RE), "index")
        .when(path.rlike(DISTRICT_RE), "district")
        .when(path.rlike(BAND_RE), "band")
        .when(path.rlike(LIST_RE), "list")
        .when(path.rlike(DETAIL_RE), "detail")
        .when(path.rlike(CITY_MARKET_RE), "city_market")
        .when(path.rlike(DISTRICT_MARKET_RE), "district_market")
        .otherwise("other")
    )
    slug = F.coalesce(
        _group(path, DISTRICT_RE, 1), _group(path, BAND_RE, 1),
        _group(path, LIST_RE, 1), _group(path, DISTRICT_MARKET_RE, 1),
    )
    band = F.coalesce(_group(path, BAND_RE, 2), _group(path, LIST_RE, 3))
    page_no = _group(path, LIST_RE, 2)
    listing = _group(path, DETAIL_RE, 1)
    return {
        "city": city_of(url),
        "page_kind": kind,
        "district_slug": slug,
        "band": to_int(band),
        "page_no": to_int(page_no),
        "listing_id": to_long(listing),
    }


def site_root(city: Column) -> Column:
    return F.concat(F.lit("https://"), city, F.lit(".example.com"))


def index_url(city: Column) -> Column:
    return F.concat(site_root(city), F.lit("/ershoufang/"))


def district_url(city: Column, slug: Column) -> Column:
    return F.concat(site_root(city), F.lit("/ershoufang/"), slug)


def band_url(city: Column, slug: Column, band: Column) -> Column:
    return F.concat(site_root(city), F.lit("/ershoufang/"), slug, F.lit("/p"), band.cast("string"))


def list_url(city: Column, slug: Column, band: Column, page_no: Column) -> Column:
    return F.concat(site_root(city), F.lit("/ershoufang/"), slug, F.lit("/pg"),
                    page_no.cast("string"), F.lit("p"), band.cast("string"))


def detail_url(city: Column, listing_id: Column) -> Column:
    return F.concat(site_root(city), F.lit("/ershoufang/"), listing_id.cast("string"), F.lit(".html"))


def city_market_url(city: Column) -> Column:
    return F.concat(site_root(city), F.lit("/fangjia"))


def district_market_url(city: Column, slug: Column) -> Column:
    return F.concat(site_root(city), F.lit("/fangjia/"), slug)
