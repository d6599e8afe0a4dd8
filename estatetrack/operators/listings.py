"""From detail pages to the typed listing snapshot.

Every stored detail page is judged and extracted in one narrow projection; the
first valid attempt per listing is then chosen and semi-joined with the IDs the
list pages showed. Only extracted text crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.functions.details import FIELDS
from estatetrack.functions.text import to_decimal, to_iso_date
from estatetrack.operators import extract as X
from estatetrack.sources.pages import first_attempt, of_kind

KEY = S.KEY
TEXT_COLUMNS = [c for c in S.LISTING_COLUMNS]


def judged_details(pages: DataFrame) -> DataFrame:
    """Every stored detail-page row with its reject reason and extracted text fields."""
    return X.detail_fields(of_kind(pages, "detail")).select(
        "fetch_id", "url", "snapshot_date", "attempt", "fetched_at", "city", "listing_id", *FIELDS)


def parted(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The figures of all pages and the judged detail pages, from rows of read_pages that hold both."""
    return read.drop(*FIELDS), judged_details(read)


def validate_listings(pages: DataFrame) -> DataFrame:
    """Reject reason, or null, of every stored detail-page row."""
    return judged_details(pages).select("fetch_id", "city", "snapshot_date", "listing_id", "attempt", "reject_reason")


def listed_ids(pages: DataFrame | None = None, *, index: DataFrame | None = None,
               lists: DataFrame | None = None) -> DataFrame:
    """IDs shown on list pages of districts on that day's index page, repeats kept.

    Reads pages, or the already extracted index and list rows.
    """
    index = index if index is not None else X.index_rows(pages)
    lists = lists if lists is not None else X.list_rows(pages)
    ids = X.listing_ids_from(lists).filter(F.col("listing_id").isNotNull())
    districts = X.districts_from(index).select("city", "snapshot_date", "district_slug", "position")
    # A district listed twice on one index page keeps its first position.
    districts = districts.groupBy("city", "snapshot_date", "district_slug").agg(F.min("position").alias("district_position"))
    # One row per indexed district and crawl day: bounded by the site's district lists.
    return ids.join(F.broadcast(districts), ["city", "snapshot_date", "district_slug"], "inner")


def _valid_choice(judged: DataFrame) -> DataFrame:
    return first_attempt(judged, KEY, usable=F.col("reject_reason").isNull())


def build_listings(pages: DataFrame | None, judged: DataFrame | None = None, *,
                   index: DataFrame | None = None, lists: DataFrame | None = None) -> DataFrame:
    """One row of extracted text per listed ID that has a valid detail page."""
    judged = judged if judged is not None else judged_details(pages)
    listed = listed_ids(pages, index=index, lists=lists).select(*KEY).distinct()
    chosen = _valid_choice(judged).join(listed, KEY, "left_semi")
    return chosen.select(*KEY, *TEXT_COLUMNS, "fetched_at")


def conform_types(built: DataFrame) -> DataFrame:
    """Type the extracted text: exact decimals, ISO dates; a failed read is null."""
    typed = {
        "total_price": to_decimal(F.col("total_price"), 12, 2),
        "unit_price": to_decimal(F.col("unit_price"), 12, 2),
        "gross_area": to_decimal(F.col("gross_area"), 10, 2),
        "inner_area": to_decimal(F.col("inner_area"), 10, 2),
        "listed_on": to_iso_date(F.col("listed_on")),
        "total_floors": F.col("total_floors").cast("int"),
    }
    extra = [c for c in built.columns if c not in KEY and c not in TEXT_COLUMNS]
    return built.select(*KEY, *[typed.get(c, F.col(c)).alias(c) for c in TEXT_COLUMNS], *extra)


def snapshot_from_pages(pages: DataFrame | None, judged: DataFrame | None = None, *,
                        index: DataFrame | None = None, lists: DataFrame | None = None) -> DataFrame:
    """The typed 28-column snapshot of every city and crawl day, with the page's fetch time."""
    built = build_listings(pages, judged, index=index, lists=lists)
    return conform_types(built).select(*S.PAGE_SNAPSHOT_COLUMNS)


def rejected_pages(judged: DataFrame) -> DataFrame:
    """Quarantine: stored detail pages that failed a check, with the reason."""
    return judged.filter(F.col("reject_reason").isNotNull()).select(
        "city", "snapshot_date", "listing_id", "fetch_id", "attempt", "url", "fetched_at", "reject_reason")
