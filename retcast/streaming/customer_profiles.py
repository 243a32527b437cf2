"""Customer spend and line count kept up to date as order lines arrive.

A Structured Streaming job reads order-line files as they land, drops
repeated lines by key (a copy arriving in a later batch is still dropped, so
the key set lives in the state store), and keeps a running total per
customer.  Each micro-batch writes only the customers it changed, into a
folder named after the batch, so a replayed batch overwrites its own output
and the job restarts from its checkpoint without double counting.  The
current profile of a customer is its row from the latest batch.

For large key sets, run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so the state spills to
local disk instead of the executor heap.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.session import is_directory, work_path
from retcast.sources.tables import raw_line_schema

PRICE = "decimal(18,2)"


def line_stream(spark: SparkSession, source: str, labelled: bool, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines as a stream of the files that land in ``source``."""
    reader = spark.readStream.schema(raw_line_schema(labelled))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, source):
        # A single exported file: watch its folder for that file name.
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    return reader.parquet(source)


def profile_stream(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: per customer, spend and line count over distinct lines."""
    distinct = lines.select("order_item_id", "user_id", "item_price").dropDuplicates(["order_item_id"])
    return distinct.groupBy("user_id").agg(
        F.sum(F.col("item_price").cast(PRICE)).alias("spend"),
        F.count("*").cast("long").alias("user_total_items"))


def start_profiles(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Start (or resume) the streaming job from ``source`` into ``out``.

    Progress is kept in ``out/_checkpoint``; customer rows changed by batch
    ``b`` are written to ``out/changes/batch_id=b``.
    """
    stream = profile_stream(line_stream(spark, source, True, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("user_id", "spend", "user_total_items")
         .write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}"))

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_profiles(spark: SparkSession, out: str) -> DataFrame:
    """Latest row per customer over all batches written so far."""
    changes = spark.read.parquet(f"{out}/changes")
    latest = changes.groupBy("user_id").agg(
        F.max_by(F.struct("spend", "user_total_items"), F.col("batch_id")).alias("s"))
    return latest.select("user_id", F.col("s.spend").cast("double").alias("user_total_expen"),
                         F.col("s.user_total_items").alias("user_total_items"))


def live_customer_profiles(spark: SparkSession, data_dir: str, out: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all order lines that have arrived and return the profiles.

    Reruns with the same ``out`` resume from the saved progress.
    """
    source = f"{data_dir.rstrip('/')}/order_lines.parquet"
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    out = out or work_path(spark, "live_customer_profiles", tag)
    query = start_profiles(spark, source, out, max_files_per_trigger)
    query.awaitTermination()
    return current_profiles(spark, out)
