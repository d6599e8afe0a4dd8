"""The page table: URL labelling and the choice among retries and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatetrack.functions import urls


def label(pages: DataFrame) -> DataFrame:
    """Add city, page_kind, district_slug, band, page_no and listing_id from each URL, and whether the fetch gave HTML.

    The URL's path is cut once and the shapes are matched against it. Pages that
    have their labels already are returned as they are.
    """
    if "page_kind" in pages.columns:
        return pages
    staged = pages.withColumn("_path", urls.path_of(F.col("url")))
    fields = urls.page_fields(F.col("url"), F.col("_path"))
    return staged.select(*pages.columns, *[c.alias(n) for n, c in fields.items()], F.col("html").isNotNull().alias("fetch_ok"))


def scan_pages(pages: DataFrame) -> DataFrame:
    """One row per stored fetch with its URL-derived labels; the HTML itself is not returned."""
    return label(pages).select(
        "fetch_id", "url", "snapshot_date", "attempt", "fetched_at", "city", "page_kind",
        "district_slug", "band", "page_no", "listing_id", "fetch_ok",
    )


def of_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Labelled pages of one kind. The URL test runs before any HTML is touched."""
    return label(pages).filter(F.col("page_kind") == kind)


def first_attempt(df: DataFrame, keys: list[str], usable=None, keep_unusable: bool = False) -> DataFrame:
    """Per key, the usable row with the lowest attempt, then lowest fetch_id.

    With keep_unusable, keys without a usable row keep one row, flagged by the
    _usable column. Grouping keeps null keys together, so keys such as a
    district page's null band need no null-safe join.

    A ranking rather than an aggregate: retries and stored copies of a page are
    dropped in each task before the shuffle, and columns that no one reads later
    aren't shuffled. Call this on extracted, narrow rows so that no HTML is
    shuffled. Usability is part of the ordering rather than a filter before it: a
    filter on an extracted column would be pushed below the extraction and
    evaluate it twice.
    """
    flag = usable if usable is not None else F.lit(True)
    w = Window.partitionBy(*keys).orderBy(F.col("_usable").desc(), "attempt", "fetch_id")
    ranked = df.withColumn("_usable", flag).withColumn("_rank", F.row_number().over(w))
    out = ranked.filter("_rank = 1").select(*keys, *[c for c in df.columns if c not in keys], "_usable")
    if usable is None:
        return out.drop("_usable")
    if not keep_unusable:
        out = out.filter(F.col("_usable")).drop("_usable")
    return out
