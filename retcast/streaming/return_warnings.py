"""Return warnings for order lines as they arrive.

The weights of evidence of customers and items and the warning threshold are
learned once from the labelled lines and saved beside the stream's progress.
Each micro-batch drops repeated lines, scores the rest and writes them to a
folder named after the batch, so warnings are out as soon as their batch is
done, and a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.functions.columns import sigmoid
from retcast.operators.encoding import WoeEncoder, WoeModel
from retcast.plans.common import labelled_lines
from retcast.plans.warning import woe_threshold_saving
from retcast.session import path_exists, work_path
from retcast.streaming.customer_profiles import line_stream

HISTORY = ["user_id", "item_id"]


def warn(lines: DataFrame, model: WoeModel, threshold: float) -> DataFrame:
    """Probability and warning of distinct lines; free items always get a warning.

    ``lines`` may be a stream: its keys are then remembered, so a copy that
    arrives later gives no second row.
    """
    distinct = lines.select("order_item_id", *HISTORY, "item_price").dropDuplicates(["order_item_id"])
    p = F.round(sigmoid(F.col("woe_user_id") + F.col("woe_item_id")), 6)
    return model.transform(distinct).withColumn("p", p).select(
        "order_item_id", "user_id", "p",
        F.when((F.col("p") > F.lit(threshold)) | (F.col("item_price") == 0), 1).otherwise(0).alias("warning"))


def learn(spark: SparkSession, data_dir: str, out: str) -> tuple[WoeModel, float]:
    """The saved model and threshold under ``out``, learned first if they are absent."""
    if not path_exists(spark, f"{out}/threshold/_SUCCESS"):
        WoeEncoder(HISTORY).fit(labelled_lines(spark, data_dir)).save(f"{out}/woe")
        woe_threshold_saving(spark, data_dir).write.mode("overwrite").parquet(f"{out}/threshold")
    best = spark.read.parquet(f"{out}/threshold").first()
    return WoeModel.load(spark, f"{out}/woe", HISTORY), float(best["threshold"])


def start_warnings(spark: SparkSession, data_dir: str, source: str, out: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Start, or resume, the warnings for the lines that land in ``source``."""
    model, threshold = learn(spark, data_dir, out)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/warnings/batch_id={batch_id}")

    stream = warn(line_stream(spark, source, False, max_files_per_trigger), model, threshold)
    writer = (stream.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def live_return_warnings(spark: SparkSession, data_dir: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Warnings for all pending lines that have arrived.

    A rerun with the same ``out`` resumes from the saved progress.
    """
    out = out or work_path(spark, "live_return_warnings")
    start_warnings(spark, data_dir, f"{data_dir.rstrip('/')}/pending_lines.parquet", out,
                   max_files_per_trigger).awaitTermination()
    return spark.read.parquet(f"{out}/warnings").drop("batch_id")
