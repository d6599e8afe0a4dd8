"""Explicit schemas of the stored tables and of the listing snapshot."""

from pyspark.sql import types as T

CITIES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("city_name", T.StringType()),
])

CRAWL_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

PRICE = T.DecimalType(12, 2)
AREA = T.DecimalType(10, 2)
AVG_PRICE = T.DecimalType(14, 2)
PCT = T.DecimalType(8, 2)

# The 28 listing columns in page order, with their types.
LISTING_FIELDS = [
    T.StructField("url", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("subarea", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("total_price", PRICE),
    T.StructField("unit_price", PRICE),
    T.StructField("gross_area", AREA),
    T.StructField("inner_area", AREA),
    T.StructField("orientation", T.StringType()),
    T.StructField("floor_level", T.StringType()),
    T.StructField("total_floors", T.IntegerType()),
    T.StructField("layout_structure", T.StringType()),
    T.StructField("building_type", T.StringType()),
    T.StructField("building_structure", T.StringType()),
    T.StructField("usage", T.StringType()),
    T.StructField("ownership_type", T.StringType()),
    T.StructField("holding_period", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("decoration", T.StringType()),
    T.StructField("elevator_ratio", T.StringType()),
    T.StructField("heating", T.StringType()),
    T.StructField("has_elevator", T.StringType()),
    T.StructField("tenure", T.StringType()),
    T.StructField("water", T.StringType()),
    T.StructField("electricity", T.StringType()),
    T.StructField("title_sharing", T.StringType()),
    T.StructField("mortgage", T.StringType()),
]
LISTING_COLUMNS = [f.name for f in LISTING_FIELDS]

KEY = ["city", "snapshot_date", "listing_id"]

# Stored daily snapshots: key, crawl time, then the 28 columns.
LISTING_SNAPSHOTS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
    ]
    + LISTING_FIELDS
)
SNAPSHOT_COLUMNS = LISTING_SNAPSHOTS.fieldNames()

# Snapshot built from pages: key, the 28 columns, then the page's fetch time.
PAGE_SNAPSHOT = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("listing_id", T.LongType()),
    ]
    + LISTING_FIELDS
    + [T.StructField("fetched_at", T.TimestampNTZType())]
)
PAGE_SNAPSHOT_COLUMNS = PAGE_SNAPSHOT.fieldNames()

SUMMARY_HISTORY = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("n_listings", T.LongType()),
    T.StructField("avg_unit_price", T.StringType()),
    T.StructField("n_deals", T.LongType()),
    T.StructField("n_added", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("n_drops", T.LongType()),
    T.StructField("avg_drop_pct", T.StringType()),
    T.StructField("n_rises", T.LongType()),
    T.StructField("avg_rise_pct", T.StringType()),
    T.StructField("site_new_listings", T.StringType()),
    T.StructField("site_new_customers", T.StringType()),
    T.StructField("site_viewings", T.StringType()),
    T.StructField("district_prices", T.ArrayType(T.StructType([
        T.StructField("district", T.StringType()),
        T.StructField("avg_unit_price", T.StringType()),
    ]))),
])

GEOCODE_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Typed daily summary: one row per city and day.
SUMMARY = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("n_listings", T.LongType()),
    T.StructField("avg_unit_price", AVG_PRICE),
    T.StructField("n_deals", T.LongType()),
    T.StructField("n_added", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("n_drops", T.LongType()),
    T.StructField("avg_drop_pct", PCT),
    T.StructField("n_rises", T.LongType()),
    T.StructField("avg_rise_pct", PCT),
    T.StructField("site_new_listings", T.LongType()),
    T.StructField("site_new_customers", T.LongType()),
    T.StructField("site_viewings", T.LongType()),
])
SUMMARY_COLUMNS = SUMMARY.fieldNames()

# Price bands the site splits every district into.
PRICE_BANDS = list(range(1, 9))
