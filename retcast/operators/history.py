"""What was known about a customer or an item on the day of an order.

Training lines must see the same history as lines that are scored live, so
nothing that happened later may count.  Lines and events are first summed up
by key and day; a running sum over a key's days then gives every state at once.
A key has one row for each day at most, however many lines a bestseller has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def known_history(lines: DataFrame, key: str) -> DataFrame:
    """State of each ``key`` on each of its order days.

    ``lines`` has ``order_date``, ``delivery_date``, ``item_price`` and
    ``return`` (null: not labelled).  Returns ``(key, order_date, lines,
    spend, known, returned, top_price)``: lines and their prices on earlier
    days, outcomes known before the day and returns among them, and the
    highest price up to and including the day.  An outcome is known once the
    line has been ordered and delivered; without a delivery date it never is.
    """
    ordered = lines.select(key, F.col("order_date").alias("day"), F.lit(1).alias("lines"), "item_price",
                           F.lit(0).alias("known"), F.lit(0).alias("returned"))
    decided = lines.where(F.col("return").isNotNull() & F.col("delivery_date").isNotNull()).select(
        key, F.greatest("order_date", "delivery_date").alias("day"), F.lit(0).alias("lines"),
        F.lit(None).cast("double").alias("item_price"), F.lit(1).alias("known"), F.col("return").alias("returned"))
    days = (ordered.unionByName(decided).where(F.col(key).isNotNull() & F.col("day").isNotNull())
            .groupBy(key, "day").agg(F.sum("lines").alias("lines"), F.sum("item_price").alias("spend"),
                                     F.sum("known").alias("known"), F.sum("returned").alias("returned"),
                                     F.max("item_price").alias("top_price")))
    upto = W.partitionBy(key).orderBy("day")
    before = upto.rowsBetween(W.unboundedPreceding, -1)
    counts = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("lines", "known", "returned")]
    return days.select(key, F.col("day").alias("order_date"), *counts,
                       F.coalesce(F.sum("spend").over(before), F.lit(0.0)).alias("spend"),
                       F.max("top_price").over(upto.rowsBetween(W.unboundedPreceding, 0)).alias("top_price"))
