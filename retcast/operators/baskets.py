"""Basket, customer and item features of order lines.

A basket is all lines of one customer on one order day.  Every feature here
is a group aggregate attached back to its lines.  Groups of items and customers
are aggregated first and joined back, rather than computed with an unordered
window: partial aggregation shrinks a hot group (the bestseller item, a heavy
customer) before the shuffle, and adaptive execution splits skewed join
partitions, so no single task ever holds a whole hot group.  Groups within a
basket are small and are counted by windows after a single shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retcast.operators.enrich import UNKNOWN

BASKET = ["user_id", "order_date"]
# Lines that one task sorts by basket and item, about; that takes some kilobytes a line.
LINES_PER_TASK = 100_000


def _attach(df: DataFrame, agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe left join of a group aggregate on its keys."""
    keys = list(keys)
    renamed = agg.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                         *[c for c in agg.columns if c not in keys])
    cond = [df[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys]
    return df.join(renamed, cond, "left").drop(*[f"__k_{k}" for k in keys])


def group_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows sharing ``keys`` with each row, the row itself included."""
    agg = df.groupBy(*keys).agg(F.count("*").cast("long").alias(name))
    return _attach(df, agg, keys)


def group_distinct(df: DataFrame, keys: Sequence[str], of: str, name: str) -> DataFrame:
    """Distinct values of ``of`` among rows sharing ``keys``; null counts as a value.

    Distinct (keys, value) pairs are formed first, then counted, so the count
    never holds a set of values in one task.
    """
    pairs = df.select(*keys, of).distinct()
    agg = pairs.groupBy(*keys).agg(F.count("*").cast("long").alias(name))
    return _attach(df, agg, keys)


def discount_features(df: DataFrame, keys: Sequence[str] = ("item_id",),
                      price: str = "item_price") -> DataFrame:
    """List price (highest price paid for the item) and the line's discount."""
    agg = df.groupBy(*keys).agg(F.max(price).alias("list_price"))
    out = _attach(df, agg, keys)
    lp = F.col("list_price")
    return out.withColumns({
        "discount_abs": lp - F.col(price),
        "discount_pc": F.when(lp == 0, F.lit(0.0)).otherwise((lp - F.col(price)) / lp),
        "is_discount": ((lp - F.col(price)) > 0).cast("int"),
    })


def price_tier(df: DataFrame, key: str = "category", price: str = "item_price",
               lo: float = 0.25, hi: float = 0.75) -> DataFrame:
    """``luxus`` at or above the group's upper quartile, else ``cheap`` at or
    below the lower quartile, else ``neutral``; quartiles interpolate linearly.

    Exact percentiles keep one counter per distinct price in a group, which
    suits prices (a few hundred distinct values); the quartile table has one
    row per category and is broadcast.
    """
    q = (df.groupBy(key)
         .agg(F.percentile(price, lo).alias("__q1"), F.percentile(price, hi).alias("__q3")))
    out = _attach(df, q, [key])
    p = F.col(price)
    tier = (F.when(p >= F.col("__q3"), "luxus").when(p <= F.col("__q1"), "cheap")
            .otherwise("neutral"))
    return out.withColumn("tier", tier).drop("__q1", "__q3")


def basket_totals(df: DataFrame, price: str = "item_price") -> DataFrame:
    """Basket value (price sum), size (line count) and a several-lines flag."""
    agg = df.groupBy(*BASKET).agg(F.sum(price).alias("basket_value"),
                                 F.count("*").cast("long").alias("basket_size"))
    out = _attach(df, agg, BASKET)
    return out.withColumn("basket_big", (F.col("basket_size") > 1).cast("int"))


def attach_all(df: DataFrame, aggregates: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Join several group aggregates of ``df`` back onto it, one after another.

    Every aggregate is computed from the same input, so the plan grows by one
    join per aggregate instead of doubling.
    """
    out = df
    for agg, keys in aggregates:
        out = _attach(out, agg, keys)
    return out


def by_customer(df: DataFrame, n_lines: int, key: str = "user_id") -> DataFrame:
    """``df``, about ``n_lines`` lines, with all lines of a customer in one task.

    The number of tasks grows with the lines, so that the memory of a task does not.
    """
    return df.repartition(max(8, n_lines // LINES_PER_TASK), key)


def by_basket(df: DataFrame) -> DataFrame:
    """``df`` with every basket in one partition, so that windows within baskets need no further shuffle."""
    return df.repartition(*BASKET)


def basket_sums(df: DataFrame, price: str = "item_price") -> DataFrame:
    """:func:`basket_totals` of lines that are already dealt to tasks by customer."""
    whole = Window.partitionBy(*BASKET)
    return df.withColumns({"basket_value": F.sum(price).over(whole), "basket_size": F.count("*").over(whole)})


def basket_matches(df: DataFrame, matches: Mapping[str, Sequence[str]]) -> DataFrame:
    """Lines in the same basket sharing the given columns, the line included.

    All counts come from one shuffle: a basket is what one customer orders on
    one day, so its lines fit a task, however popular an item is.
    """
    return count_matches(by_basket(df), matches)


def count_matches(df: DataFrame, matches: Mapping[str, Sequence[str]]) -> DataFrame:
    """:func:`basket_matches` of lines that are already dealt to tasks by customer or basket.

    Longer lists of columns come first: lines sorted by item and size are also sorted by item.
    """
    for name, cols in sorted(matches.items(), key=lambda m: -len(m[1])):
        df = df.withColumn(name, F.count("*").over(Window.partitionBy(*BASKET, *cols)))
    return df


def basket_variety(df: DataFrame, variety: Mapping[str, Sequence[str]], of: str = "item_size") -> DataFrame:
    """Distinct values of ``of`` among basket lines sharing the given columns; null counts as a value."""
    return count_variety(by_basket(df), variety, of)


def count_variety(df: DataFrame, variety: Mapping[str, Sequence[str]], of: str = "item_size") -> DataFrame:
    """:func:`basket_variety` of lines that are already dealt to tasks by customer or basket."""
    return df.withColumns({
        name: F.size(F.collect_set(F.struct(of)).over(Window.partitionBy(*BASKET, *cols))).cast("long")
        for name, cols in variety.items()})


def customer_totals(df: DataFrame, price: str = "item_price") -> DataFrame:
    """Customer spend and line count over all of the customer's lines."""
    agg = df.groupBy("user_id").agg(F.sum(price).alias("user_total_expen"),
                                   F.count("*").cast("long").alias("user_total_items"))
    return _attach(df, agg, ["user_id"])


def purchase_number(df: DataFrame) -> DataFrame:
    """1-based position of the line's order day among the customer's order days.

    The ranking window runs over distinct (customer, day) pairs, at most one
    per calendar day per customer, so even the heaviest customer's partition
    is bounded by the length of the time span.
    """
    days = df.select(*BASKET).distinct()
    w = Window.partitionBy("user_id").orderBy("order_date")
    ranked = days.withColumn("purchase_number", F.dense_rank().over(w).cast("long"))
    return _attach(df, ranked, BASKET)


def earlier_basket_history(df: DataFrame, label: str = "return") -> DataFrame:
    """Baskets, lines and returns of the customer on earlier order days only.

    Each line sees only baskets strictly before its own order day, so its own
    label and those of its basket never enter the feature.  Lines are first
    reduced to one row per (customer, day); the ordered window runs over that
    table, whose partitions are bounded by the number of calendar days.  A
    line without a customer or an order day gets nulls.
    """
    days = (df.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy(*BASKET).agg(F.count("*").cast("long").alias("__n"),
                                  F.sum(F.col(label)).cast("long").alias("__r")))
    before = Window.partitionBy("user_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    hist = days.select(
        *BASKET,
        F.count("*").over(before).cast("long").alias("prior_baskets"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("prior_lines"),
        F.coalesce(F.sum("__r").over(before), F.lit(0)).cast("long").alias("prior_returns"))
    out = df.join(hist, BASKET, "left")
    return out.withColumn("prior_return_rate",
                          F.try_divide(F.col("prior_returns").cast("double"), F.col("prior_lines").cast("double")))


def category_flag(df: DataFrame, cat: str = "category") -> DataFrame:
    """1 when the line's item has a known category."""
    return df.withColumn("category_known", (F.col(cat) != F.lit(UNKNOWN)).cast("int"))
