"""The daily digest text and its HTML form for mailing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatetrack.operators.history import latest_per_city

MISSING = "-"


def _int(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(MISSING))


def _price(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("decimal(14,2)").cast("string"), F.lit(MISSING))


def _pct(pct: str, count: str) -> F.Column:
    value = F.concat(F.col(pct).cast("decimal(8,2)").cast("string"), F.lit("%"))
    return F.when(F.col(count) == 0, F.lit("0")).otherwise(F.coalesce(value, F.lit(MISSING)))


def digest_text() -> F.Column:
    """The fixed two-block digest: the run's figures, a blank line, the site's counters."""
    lines = [
        F.lit("本期统计信息："),
        F.concat(F.lit("线上总套数："), _int("n_listings"), F.lit("套，均价："), _price("avg_unit_price"), F.lit("元/平米")),
        F.concat(F.lit("昨日成交数："), _int("n_deals"), F.lit("套")),
        F.concat(F.lit("新上房源数："), _int("n_added"), F.lit("套")),
        F.concat(F.lit("下架房源数："), _int("n_removed"), F.lit("套")),
        F.concat(F.lit("降价房源数："), _int("n_drops"), F.lit("套，均降："), _pct("avg_drop_pct", "n_drops")),
        F.concat(F.lit("涨价房源数："), _int("n_rises"), F.lit("套，均涨："), _pct("avg_rise_pct", "n_rises")),
        F.lit(""),
        F.lit("站点统计信息："),
        F.concat(F.lit("新增房源数："), _int("site_new_listings"), F.lit("套")),
        F.concat(F.lit("新增客户数："), _int("site_new_customers"), F.lit("人")),
        F.concat(F.lit("新增带看数："), _int("site_viewings"), F.lit("次")),
    ]
    return F.concat(*[F.concat(line, F.lit("\n")) for line in lines])


def as_html(text: F.Column) -> F.Column:
    return F.concat(F.lit("<p>"), F.replace(text, F.lit("\n"), F.lit("<br>")), F.lit("</p>"))


def daily_digest(summary: DataFrame) -> DataFrame:
    """Digest text and HTML of every summary row."""
    with_text = summary.select("city", "snapshot_date", digest_text().alias("digest_text"))
    return with_text.select("city", "snapshot_date", "digest_text", as_html(F.col("digest_text")).alias("digest_html"))


def latest_digest(summary: DataFrame) -> DataFrame:
    """Digest of each city's newest summary row."""
    return daily_digest(latest_per_city(summary))
