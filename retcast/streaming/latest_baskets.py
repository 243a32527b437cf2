"""Each customer's latest basket, followed while order lines arrive.

What is remembered of a customer are the lines of their latest basket.  Every
micro-batch merges its lines with those remembered so far in one Spark job and
saves the result for the next one, so a newer basket replaces an older one.
Items ordered in several sizes are counted, since they often come back.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from retcast.session import remove_folder, work_path
from retcast.streaming.customer_profiles import line_stream


def merge_baskets(arrived: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The lines of each customer's latest order date, each once; ``changed`` marks those of new arrival."""
    lines = arrived.withColumn("changed", F.lit(True))
    if known is not None:
        lines = known.withColumn("changed", F.lit(False)).unionByName(lines)
    newest = F.max("order_date").over(Window.partitionBy("user_id"))
    latest = lines.withColumn("__newest", newest).where(F.col("order_date") == F.col("__newest"))
    # A line that is known already stays as it is when a copy arrives.
    line = F.min(F.struct("changed", "item_id", "item_size", "item_price")).alias("line")
    return latest.groupBy("user_id", "order_date", "order_item_id").agg(line, F.bool_or("changed").alias("changed")) \
        .select("user_id", "order_date", "order_item_id", "line.item_id", "line.item_size", "line.item_price", "changed")


@F.pandas_udf(DoubleType())
def exact_sum(prices: pd.Series) -> pd.Series:
    """An exactly rounded sum, which does not depend on the order of the lines."""
    return prices.map(math.fsum).astype(float)


def summarise(lines: DataFrame) -> DataFrame:
    """One row for each basket that new lines have reached."""
    items = lines.groupBy("user_id", "order_date", "item_id").agg(
        F.count("*").alias("lines"), F.collect_list("item_price").alias("prices"),
        F.size(F.collect_set(F.struct("item_size"))).alias("sizes"), F.bool_or("changed").alias("changed"))
    baskets = items.groupBy("user_id", "order_date").agg(
        F.sum("lines").alias("lines"), F.flatten(F.collect_list("prices")).alias("prices"),
        F.count_if(F.col("sizes") > 1).alias("size_choices"), F.bool_or("changed").alias("changed"))
    return baskets.where("changed").select("user_id", "order_date", "lines", exact_sum("prices").alias("basket_value"), "size_choices")


def start_baskets(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start, or resume, following the unlabelled lines that land in ``source``.

    Changed customers of a micro-batch, and the baskets known after it, go to
    folders named after the batch, so a batch that is repeated after a failure
    overwrites its own output.  Baskets that a later batch of this run has
    replaced are removed.
    """
    lines = line_stream(spark, source, False, max_files_per_trigger).select(
        "user_id", "order_date", "order_item_id", "item_id", F.upper("item_size").alias("item_size"), "item_price")
    written: set[int] = set()

    def folder(batch_id: int) -> str:
        return f"{out}/baskets/{batch_id}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = session.read.parquet(folder(batch_id - 1)).drop("changed") if batch_id else None
        merge_baskets(batch, known).write.mode("overwrite").parquet(folder(batch_id))
        summarise(session.read.parquet(folder(batch_id))).write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        written.add(batch_id)
        if batch_id - 2 in written:  # the one before this batch is needed if it has to be repeated
            remove_folder(session, folder(batch_id - 2))
            written.remove(batch_id - 2)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_baskets(spark: SparkSession, out: str) -> DataFrame:
    """The newest state of each customer over all batches written so far."""
    columns = ["order_date", "lines", "basket_value", "size_choices"]
    newest = spark.read.parquet(f"{out}/changes").groupBy("user_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("b"))
    return newest.select("user_id", "b.*").withColumn("order_date", F.to_date("order_date"))


def live_latest_baskets(spark: SparkSession, data_dir: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest basket of every customer with pending lines; a rerun with the same ``out`` resumes."""
    out = out or work_path(spark, "live_latest_baskets")
    start_baskets(spark, f"{data_dir.rstrip('/')}/pending_lines.parquet", out, max_files_per_trigger).awaitTermination()
    return current_baskets(spark, out)
