"""Cleaning and simple imputation of raw order lines.

The raw export repeats about one line in 250 as an exact copy, writes ``?`` for
missing dates and a ``1990-12-31`` placeholder for unknown deliveries, and has
implausible birth dates.  :func:`clean_lines` turns it into one typed row per
line; the imputers fill the remaining gaps with statistics of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retcast.functions import columns as C

MISSING = "?"
DELIVERY_PLACEHOLDER = "1990-12-31"
MIN_AGE, MAX_AGE = 16, 100

CLEAN_COLUMNS = [
    "order_item_id", "order_date", "delivery_date", "no_return", "deliver_time",
    "order_month", "order_weekday", "order_year", "item_id", "item_size",
    "item_color", "brand_id", "item_price", "user_id", "user_title", "user_dob",
    "age_na", "age", "user_state", "user_reg_date", "account_age_order",
]


def distinct_lines(df: DataFrame, key: str = "order_item_id", near: Sequence[str] = ()) -> DataFrame:
    """One row per key.  Repeated keys are exact copies, so any copy will do.

    Copies also agree in every other column.  If rows are already dealt to
    tasks by some of these, name them in ``near``, and no row moves again.

    Deduplication is an aggregate, so every task drops its local copies before
    the shuffle: a key repeated millions of times moves one row per task.
    """
    return df.dropDuplicates([*near, key])


def null_sentinels(df: DataFrame, sentinels: Mapping[str, Iterable[str]]) -> DataFrame:
    """Replace sentinel text values (``?``, placeholder dates) by null."""
    for name, values in sentinels.items():
        df = df.withColumn(name, C.null_if_in(name, values))
    return df


def flag_missing(df: DataFrame, flags: Mapping[str, str], marker: str = MISSING) -> DataFrame:
    """``flag = 1`` where the raw column holds the missing marker, else 0.

    Call before masking implausible values: a placeholder delivery date or an
    age of 110 is not *missing* in the raw data and keeps flag 0.
    """
    for name, flag_name in flags.items():
        df = df.withColumn(flag_name, F.when(F.col(name) == marker, 1).otherwise(0))
    return df


def mask_outside(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Null a value outside ``lo <= x < hi``; the row stays."""
    return df.withColumn(column, C.within(column, lo, hi))


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with parsed dates and flags for missing ones; a typed line is shorter than a raw one."""
    df = flag_missing(raw, {"delivery_date": "no_return", "user_dob": "age_na"})
    df = null_sentinels(df, {"delivery_date": [MISSING, DELIVERY_PLACEHOLDER],
                             "user_dob": [MISSING]})
    return df.withColumns({c: C.parse_date(c) for c in ("order_date", "delivery_date", "user_dob", "user_reg_date")})


def clean_lines(raw: DataFrame, near: Sequence[str] = (),
                deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Typed, deduplicated order lines with delivery, calendar and age fields.

    Works for labelled and unlabelled lines; the label passes through when
    present.  Dates that do not parse as ``yyyy-MM-dd`` become null.  For
    ``near`` see :func:`distinct_lines`; ``deal`` deals the lines to tasks by
    these columns, after they are typed.
    """
    labelled = "return" in raw.columns
    df = typed_lines(raw)
    df = distinct_lines(deal(df) if deal else df, near=near)
    df = (df
          .withColumn("deliver_time", C.days_between("delivery_date", "order_date"))
          .withColumn("order_month", C.month_name("order_date"))
          .withColumn("order_weekday", C.weekday_name("order_date"))
          .withColumn("order_year", F.year("order_date"))
          .withColumn("age", C.within(C.age_at("order_date", "user_dob"), MIN_AGE, MAX_AGE)
                      .cast("int"))
          .withColumn("item_size", C.normalize_label("item_size"))
          .withColumn("account_age_order", C.days_between("order_date", "user_reg_date")))
    return df.select(*CLEAN_COLUMNS, *(["return"] if labelled else []))


def impute_mean(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill nulls with the column mean over the whole table (not rounded).

    The means are fitted once (one small aggregate) and applied as literals,
    like ``pyspark.ml.feature.Imputer`` does.
    """
    cols = list(cols)
    stats = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(stats[c]).cast("double"))
                           for c in cols})


def impute_median(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill nulls with the exact column median; an even count averages the middle two.

    ``median`` keeps one counter per distinct value, which suits day counts and
    ages; use ``percentile_approx`` for continuous columns.
    """
    cols = list(cols)
    stats = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(stats[c]).cast("double"))
                           for c in cols})


def impute_lines(clean: DataFrame) -> DataFrame:
    """Mean age and median delivery time filled in; other columns unchanged."""
    return impute_median(impute_mean(clean, ["age"]), ["deliver_time"])


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Keep only rows without a null in any of ``cols`` (all columns by default)."""
    return df.dropna("any", subset=list(cols) if cols is not None else None)
