"""Exact half-to-even division used for prices and percentages."""

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatetrack.functions.numbers import ratio_half_even


def expected(a: Decimal, b: Decimal, factor: int) -> Decimal | None:
    if b == 0:
        return None
    return (a * factor / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**7)), min_size=1, max_size=20))
def test_ratio_matches_decimal_arithmetic(spark, pairs):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(12,2), b decimal(12,2)")
    got = df.select(ratio_half_even(F.col("a"), 2, F.col("b"), 2, 2, T.DecimalType(20, 2), factor=100).alias("r")).collect()
    for (a, b), r in zip(rows, got):
        assert r["r"] == expected(a, b, 100)


def test_ties_go_to_even(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("800.00"))], "a decimal(12,2), b decimal(12,2)")
    got = df.select(ratio_half_even(F.col("a"), 2, F.col("b"), 2, 2, T.DecimalType(8, 2), factor=100).alias("r")).first()["r"]
    assert got == Decimal("0.12")
