"""Text cleaning and number reading as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A number: optional minus, digits, optional point with digits; nothing else.
NUMBER_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
DIGITS_RE = r"^[0-9]+\z"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Every character with Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# The site's placeholder text for "no data".
NO_DATA = "暂无数据"


def strip(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces such as U+3000 included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_number(c: Column) -> Column:
    return c.rlike(NUMBER_RE)


def is_digits(c: Column) -> Column:
    return c.rlike(DIGITS_RE)


def digits_only(c: Column) -> Column:
    """Every digit of the string, joined in order."""
    return F.regexp_replace(c, r"[^0-9]+", "")


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Read a number into decimal(precision, scale), rounding half to even.

    Text that is not a number, or a value that does not fit, gives null.
    """
    wide = c.try_cast(T.DecimalType(38, 18))
    rounded = F.bround(wide, scale)
    return F.when(is_number(c), rounded.try_cast(T.DecimalType(precision, scale)))


def to_long(c: Column) -> Column:
    """All-digit text as bigint, else null."""
    return F.when(is_digits(c), c.try_cast(T.LongType()))


def to_int(c: Column) -> Column:
    return F.when(is_digits(c), c.try_cast(T.IntegerType()))


def to_iso_date(c: Column) -> Column:
    """A date written yyyy-MM-dd, else null."""
    return F.when(c.rlike(ISO_DATE_RE), c.try_cast(T.DateType()))
