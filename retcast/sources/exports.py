"""Order exports in comma-separated text, loaded without losing or bending a record.

Every record is judged by its text: it needs one value per column, and the
number columns need valid numbers.  Text may be anything, also empty.  Sound
records get the column types of the order-line tables; broken ones are set aside
with their full text and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retcast.sources.tables import load_stage, raw_line_schema, save_stage

# Quotes inside a quoted value are doubled; all other characters stand for themselves.
CSV = {"quote": '"', "escape": '"'}
WHOLE, DECIMAL = r"^[+-]?\d+$", r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
MISSING_VALUES, EXTRA_VALUES, BAD_VALUE = "missing values", "extra values", "bad value"


def read_records(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """``record``: the text of each record of an export with headers.

    Quoted values may hold line breaks; each file is then read by one task, so a
    large export should come in many files.  Without ``line_breaks`` files are
    split.
    """
    # A record of more than one value does not fit this schema, so its whole text is kept.
    return (spark.read.schema("only string, record string")
            .options(header=True, multiLine=line_breaks, columnNameOfCorruptRecord="record", maxCharsPerColumn=-1, **CSV)
            .csv(path).select(F.coalesce("record", "only").alias("record")))


def _typed(value: Column, kind: T.DataType) -> Column:
    """The value in its column type; null for a number that is missing or invalid."""
    if isinstance(kind, T.StringType):
        return F.coalesce(value, F.lit(""))
    number = F.when(value.rlike(DECIMAL if isinstance(kind, T.DoubleType) else WHOLE), value.try_cast(kind))
    return F.when(F.abs(number) < float("inf"), number) if isinstance(kind, T.DoubleType) else number


def judge_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns of ``schema``, then ``problem`` and ``record``, which are null for sound records.

    Of a broken record only the first column is kept, where it is valid.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema] + [T.StructField("__odd", T.StringType())])
    options = {**CSV, "multiLine": "true", "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": "__odd"}
    rows = records.select("record", F.from_csv("record", ", ".join(f"`{f.name}` string" for f in texts), options).alias("t"))
    rows = rows.select("record", F.col("t.__odd").isNotNull().alias("odd"),
                       *[_typed(F.col("t")[f.name], f.dataType).alias(f.name) for f in schema])
    n_values = F.size(F.split(F.regexp_replace("record", '"[^"]*+"', ""), ","))
    invalid = F.greatest(F.lit(False), *[F.col(f.name).isNull() for f in schema])
    problem = (F.when(F.col("odd") & (n_values < len(schema)), MISSING_VALUES).when(F.col("odd"), EXTRA_VALUES)
               .when(invalid, BAD_VALUE))
    rows = rows.withColumn("problem", problem)
    sound, first = F.col("problem").isNull(), schema[0].name
    return rows.select(first, *[F.when(sound, F.col(f.name)).alias(f.name) for f in schema[1:]], "problem",
                       F.when(~sound, F.col("record")).alias("record"))


def load_order_export(spark: SparkSession, path: str, out: str, labelled: bool = True, line_breaks: bool = True) -> DataFrame:
    """Load an export into tables under ``out`` and return all its records, judged.

    The export is parsed once.  ``records/state=loaded`` holds the sound records,
    ``records/state=quarantine`` the broken ones with ``problem`` and ``record``,
    and ``report`` the numbers of records read, loaded and set aside.
    """
    judged = judge_records(read_records(spark, path, line_breaks), raw_line_schema(labelled))
    state = F.when(F.col("problem").isNull(), "loaded").otherwise("quarantine")
    judged.withColumn("state", state).write.partitionBy("state").mode("errorifexists").parquet(f"{out}/records")
    records = spark.read.schema(T.StructType([*judged.schema, T.StructField("state", T.StringType())])).parquet(f"{out}/records")
    save_stage(records.agg(F.count("*").alias("read"), F.count_if(F.col("state") == "loaded").alias("loaded"),
                           F.count_if(F.col("state") == "quarantine").alias("set_aside")), f"{out}/report", "errorifexists")
    return records.drop("state")


def export_report(spark: SparkSession, out: str) -> dict[str, int]:
    """Numbers of records ``read``, ``loaded`` and ``set_aside`` by a finished load."""
    return load_stage(spark, f"{out}/report").first().asDict()
