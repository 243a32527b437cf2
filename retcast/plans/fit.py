"""Which items run small or large?  Customers who tried several sizes and kept one tell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.operators.cleaning import MISSING
from retcast.plans.common import labelled_lines

# Letter sizes from small to large.
LETTER_SIZES = ["XXS", "XS", "S", "M", "L", "XL", "XXL", "3XL", "4XL", "5XL"]


def size_order(size: Column) -> tuple[Column, Column]:
    """Kind of an upper-case size (``letter``, ``number`` or null) and its place among its kind."""
    letter = F.array_position(F.array(*[F.lit(s) for s in LETTER_SIZES]), size)
    number = size.rlike(r"^[0-9]+\+?$")
    half = F.when(size.endswith("+"), 0.5).otherwise(0.0)
    return (F.when(letter > 0, "letter").when(number, "number"),
            F.when(letter > 0, letter.cast("double")).when(number, F.rtrim(size, F.lit("+")).try_cast("double") + half))


def item_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how often the largest or the smallest of several tried sizes was kept.

    A trial is one customer's delivered lines of an item on one day, in two or
    more comparable sizes, of which exactly one line was kept.  ``tendency`` runs
    from -1 (the item runs large) to 1 (it runs small).
    """
    kind, place = size_order(F.upper("item_size"))
    lines = labelled_lines(spark, data_dir).where(F.col("delivery_date") != MISSING).select(
        "user_id", "order_date", "item_id", kind.alias("kind"), place.alias("place"), (F.col("return") == 0).alias("kept"))
    trials = lines.groupBy("user_id", "order_date", "item_id").agg(
        F.min("place").alias("smallest"), F.max("place").alias("largest"), F.max(F.when(F.col("kept"), F.col("place"))).alias("kept"),
        F.count_if("kept").alias("n_kept"), F.count_if(F.col("kind").isNull()).alias("n_other"),
        (F.min("kind") == F.max("kind")).alias("one_kind"))
    trials = trials.where("n_kept = 1 AND n_other = 0 AND one_kind AND smallest < largest")
    report = trials.groupBy("item_id").agg(
        F.count("*").alias("trials"), F.count_if(F.col("kept") == F.col("largest")).alias("kept_largest"),
        F.count_if(F.col("kept") == F.col("smallest")).alias("kept_smallest"))
    return report.withColumn("tendency", (F.col("kept_largest") - F.col("kept_smallest")) / F.col("trials"))
