"""Lookups and entity enrichment: colours, states, age bands, size categories.

Lookup tables are small and fixed (colours, 16 states, 11 age bands, a few
size lists).  They are broadcast only after their row count is checked; a
lookup that has grown past the bound is joined by a shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retcast.functions.columns import normalize_label

LOOKUP_MAX_ROWS = 100_000
# Facts of items or levels, a few short columns each, are broadcast up to this many rows.
LEVELS_MAX_ROWS = 1_000_000
UNKNOWN = "unknown"


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` when it has at most ``max_rows`` rows.

    The count is an action on a small table; beyond the bound the join falls
    back to Spark's own choice (sort-merge, or a runtime broadcast by AQE).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def map_categories(df: DataFrame, col: str, lookup: DataFrame, lookup_key: str,
                   value: str, default: str = "other") -> DataFrame:
    """Map a raw spelling to its group by exact match; unknown spellings get ``default``."""
    lk = bounded_broadcast(lookup.select(F.col(lookup_key).alias("__key"), F.col(value).alias("__val")))
    out = df.join(lk, F.col(col) == F.col("__key"), "left")
    return out.withColumn(value, F.coalesce(F.col("__val"), F.lit(default))).drop("__key", "__val")


def enrich(df: DataFrame, lookup: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Attach lookup columns on an exact key (state → income and region)."""
    return df.join(bounded_broadcast(lookup), on, how)


def band_lookup(df: DataFrame, col: str, bands: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Attach the band with ``lo <= x < hi``; a null bound is open; null x gets nulls.

    A range join against a broadcast table of a few bands: each line checks
    the bands locally, with no shuffle of the lines.
    """
    b = bounded_broadcast(bands.withColumnRenamed(lo, "__lo").withColumnRenamed(hi, "__hi"))
    x = F.col(col)
    cond = (x.isNotNull() & (F.col("__lo").isNull() | (x >= F.col("__lo")))
            & (F.col("__hi").isNull() | (x < F.col("__hi"))))
    return df.join(b, cond, "left").drop("__lo", "__hi")


def unambiguous_tokens(size_lists: DataFrame, token: str = "size_token",
                       category: str = "category") -> DataFrame:
    """Tokens that occur exactly once over all size lists, with their category.

    A repeat inside one list also makes a token ambiguous.
    """
    return (size_lists.groupBy(token)
            .agg(F.count("*").alias("__n"), F.min(category).alias(category))
            .where(F.col("__n") == 1).drop("__n"))


def size_labels(df: DataFrame, size_col: str, vocab: DataFrame, token: str = "size_token",
                category: str = "category", out: str = "size_label") -> DataFrame:
    """Per-line label: the category of the upper-cased size if unambiguous, else ``unknown``."""
    v = bounded_broadcast(vocab.select(F.col(token).alias("__tok"), F.col(category).alias("__cat")))
    joined = df.join(v, normalize_label(F.col(size_col)) == F.col("__tok"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__cat"), F.lit(UNKNOWN))).drop("__tok", "__cat")


def item_categories(df: DataFrame, size_lists: DataFrame, entity: str = "item_id",
                    size_col: str = "item_size", max_labels: int = 2) -> DataFrame:
    """One category per item from the sizes it is ordered in.

    More than ``max_labels`` distinct line labels (``unknown`` included) makes
    the item ``unknown``; otherwise the alphabetically smallest label wins.
    Distinct (item, label) pairs are formed first, so a bestseller with
    millions of lines reaches the final aggregate as a handful of rows.
    """
    labelled = size_labels(df.select(entity, size_col), size_col, unambiguous_tokens(size_lists))
    pairs = labelled.select(entity, "size_label").distinct()
    return (pairs.groupBy(entity)
            .agg(F.count("*").alias("__n"), F.min("size_label").alias("category"))
            .select(entity, F.when(F.col("__n") > max_labels, F.lit(UNKNOWN))
                    .otherwise(F.col("category")).alias("category")))


def attach_profile(df: DataFrame, profile: DataFrame, on: str | Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join an entity-level result (category, rate, segment) back to the lines."""
    return df.join(profile, on, how)


def fit_entity_totals(train: DataFrame, key: str, price: str = "item_price",
                      spend: str = "user_total_expen", items: str = "user_total_items") -> DataFrame:
    """Spend and line count per entity, from training rows only."""
    return train.groupBy(key).agg(F.sum(price).alias(spend), F.count("*").cast("long").alias(items))


def attach_entity_totals(df: DataFrame, totals: DataFrame, key: str,
                         spend: str = "user_total_expen", items: str = "user_total_items") -> DataFrame:
    """Attach fitted totals; an entity unseen in training gets 0 and 0."""
    out = df.join(totals, key, "left")
    return out.withColumns({spend: F.coalesce(F.col(spend), F.lit(0.0)),
                            items: F.coalesce(F.col(items), F.lit(0)).cast("long")})


def income_proxy(income_bl: Column, income_age: Column, price: Column) -> tuple[Column, Column]:
    """``income_ind = sqrt(income_bl * income_age)`` and ``price / income_ind``."""
    ind = F.sqrt(income_bl * income_age)
    return ind, F.try_divide(price, ind)
