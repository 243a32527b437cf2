"""Scalar column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Text to date; anything that is not a valid ``fmt`` date becomes null."""
    return F.try_to_date(col_of(c), fmt)


def null_if_in(c: str | Column, values) -> Column:
    """The value, or null when it is one of the sentinel ``values``."""
    c = col_of(c)
    return F.when(~c.isin(list(values)), c)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed day difference ``end - start``; null when either side is null."""
    return F.datediff(col_of(end), col_of(start))


def month_name(d: str | Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(col_of(d), "MMMM")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name (``Monday``)."""
    return F.date_format(col_of(d), "EEEE")


def age_at(order_date: str | Column, dob: str | Column) -> Column:
    """Age in whole years as order year minus birth year; month and day ignored."""
    return F.year(col_of(order_date)) - F.year(col_of(dob))


def within(c: str | Column, lo: float, hi: float) -> Column:
    """The value when ``lo <= c < hi``, else null."""
    c = col_of(c)
    return F.when((c >= lo) & (c < hi), c)


def normalize_label(c: str | Column) -> Column:
    """Upper-case a size token so that ``xl`` and ``XL`` are one level."""
    return F.upper(col_of(c))


def flag(cond: Column) -> Column:
    """Boolean condition as a 0/1 integer; null stays null."""
    return cond.cast("int")


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b``, null when ``b`` is zero or null (ANSI mode raises instead)."""
    return F.try_divide(col_of(a), col_of(b))


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(c)))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col_of(c), F.lit(lo)), F.lit(hi))


def key_hash(x: str | Column, seed: int) -> Column:
    """Repeatable 31-bit integer hash of a non-negative 64-bit key.

    ``a = ((x mod p) * 48271 + seed * 1000003) mod p``;
    ``h = (a * a + 12345) mod p`` with ``p = 2^31 - 1``.  Intermediate values
    stay below 2^63, and the same arithmetic runs in any SQL engine, so splits
    and folds do not depend on partitioning or on a random stream.
    """
    p = F.lit(2147483647).cast("long")
    a = ((col_of(x).cast("long") % p) * F.lit(48271) + F.lit(seed * 1000003)) % p
    return (a * a + F.lit(12345)) % p
