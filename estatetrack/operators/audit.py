"""Differences between two tables with the same key, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatetrack import schema as S
from estatetrack.operators.snapshots import DAY, latest
from estatetrack.sources.pages import label


def differences(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str], names: tuple[str, str]) -> DataFrame:
    """keys, difference, and both sides' values as text, for every key on one side only and every column that differs.

    A key on one side only gives one row, only_ with that side's name. Null equals
    null only. Each key must be unique and without nulls on either side.
    """
    sides = [df.select(*keys, F.struct(*columns).alias(f"_{n}")) for df, n in zip((left, right), names)]
    a, b = (f"_{n}" for n in names)
    none = F.lit(None).cast("string")

    def row(difference: str, x: F.Column, y: F.Column) -> F.Column:
        return F.struct(F.lit(difference).alias("difference"), x.alias(f"{names[0]}_value"), y.alias(f"{names[1]}_value"))

    changed = F.array_compact(F.array(*[
        F.when(~F.col(a)[c].eqNullSafe(F.col(b)[c]), row(c, F.col(a)[c].cast("string"), F.col(b)[c].cast("string"))) for c in columns]))
    found = F.when(F.col(b).isNull(), F.array(row(f"only_{names[0]}", none, none))) \
        .when(F.col(a).isNull(), F.array(row(f"only_{names[1]}", none, none))).otherwise(changed)
    return sides[0].join(sides[1], keys, "full").select(*keys, F.inline(found))


def reextraction_audit(pages: DataFrame, snapshots: DataFrame, extracted: DataFrame) -> DataFrame:
    """Where stored snapshots differ from what their pages say now.

    extracted is the snapshot built from pages anew. Compared are the cities and days
    that have stored rows and requests for detail pages.
    """
    # Bounded by cities and days.
    days = F.broadcast(label(pages).filter("page_kind = 'detail'").select(*DAY).distinct().join(snapshots.select(*DAY).distinct(), DAY, "left_semi"))
    stored = latest(snapshots.join(days, DAY, "left_semi"))
    return differences(stored, extracted.join(days, DAY, "left_semi"), S.KEY, S.LISTING_COLUMNS, ("stored", "page")) \
        .withColumn("difference", F.regexp_replace("difference", "^only_page$", "only_pages"))
