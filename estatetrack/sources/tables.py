"""Readers of the stored tables, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatetrack import schema as S

_SCHEMAS = {
    "cities": S.CITIES,
    "crawl_pages": S.CRAWL_PAGES,
    "earlier_pages": S.CRAWL_PAGES,
    "listing_snapshots": S.LISTING_SNAPSHOTS,
    "summary_history": S.SUMMARY_HISTORY,
    "geocode_responses": S.GEOCODE_RESPONSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream: as a pattern it may name a file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of data_dir with its declared schema, never inferred."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "crawl_pages")


def all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest crawl's pages and those kept from earlier ones."""
    return read(spark, data_dir, "earlier_pages").unionAll(crawl_pages(spark, data_dir))


def listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "listing_snapshots")


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "summary_history")


def geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "geocode_responses")


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "cities")
