"""Brand profiles kept up to date from one saved summary per brand and day.

A day's lines are read once.  Their summary holds exact sums and mergeable
sketches: distinct customers and items, and the distribution of prices.  Monthly
and overall profiles merge the saved summaries, so a new day costs the reading of
that day alone.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retcast.operators.cleaning import distinct_lines
from retcast.session import work_path
from retcast.sources import tables

# Distinct counts have a standard error of about 0.6%, price ranks one of about 0.1%.
DISTINCT_BITS = 15
PRICE_SKETCH_SIZE = 4000
MONEY = "decimal(28,8)"


def summarise_days(lines: DataFrame) -> DataFrame:
    """One row per brand and order date, from the lines of these dates only."""
    return distinct_lines(lines).groupBy("order_date", "brand_id").agg(
        F.count("*").alias("lines"), F.sum(F.col("item_price").cast(MONEY)).alias("revenue"),
        F.hll_sketch_agg("user_id", F.lit(DISTINCT_BITS)).alias("customers"),
        F.hll_sketch_agg("item_id", F.lit(DISTINCT_BITS)).alias("items"),
        F.kll_sketch_agg_double("item_price", F.lit(PRICE_SKETCH_SIZE)).alias("prices"))


def add_days(lines: DataFrame, out: str) -> None:
    """Add the summaries of one or more whole days to the table under ``out``.

    Nothing saved before is read or changed.  A day that is delivered again gets
    newer summaries, and only the newest delivery of a day counts.
    """
    summarise_days(lines).withColumn("delivery", F.lit(time.time_ns())).write.mode("append").parquet(f"{out}/days")


def current_days(spark: SparkSession, out: str) -> DataFrame:
    """Summaries of the newest delivery of each day."""
    newest = F.max("delivery").over(Window.partitionBy("order_date"))
    return (tables.load_stage(spark, f"{out}/days").withColumn("newest", newest)
            .where(F.col("delivery") == F.col("newest")).drop("delivery", "newest"))


def brand_profiles(days: DataFrame) -> DataFrame:
    """Profile of every brand for each calendar month with lines, and for all days."""
    periods = F.array(F.substring("order_date", 1, 7), F.lit("all"))
    merged = days.withColumn("period", F.explode(periods)).groupBy("brand_id", "period").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("double").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items"),
        F.kll_merge_agg_double("prices", F.lit(PRICE_SKETCH_SIZE)).alias("prices"))
    return merged.withColumn("price_median", F.kll_sketch_get_quantile_double("prices", F.lit(0.5))).drop("prices")


def brand_profile_updates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Profiles after all labelled lines have arrived, here in one delivery of many days."""
    out = out or work_path(spark, "brand_days")
    add_days(tables.read_order_lines(spark, data_dir), out)
    return brand_profiles(current_days(spark, out))
