"""Readers of the text tables and helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retcast.session import work_path
from retcast.sources.tables import save_and_reload

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

# A table is broadcast only after a count shows that it has no more rows than this.
BROADCAST_MAX_ROWS = 200_000

# A key is hot when it holds at least this share of all rows, so at most 1,000 keys are.
HOT_SHARE = 0.001


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the text tables as it is stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and continue from there."""
    return save_and_reload(df, work_path(df.sparkSession, name))


def replace_each(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of a few characters replaced (cheap where they are rare)."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def words_of(text: Column) -> Column:
    """Words of a text: the non-empty parts between separators (null: none)."""
    return F.array_remove(F.split(replace_each(F.coalesce(text, F.lit("")), SPACES[1:], " "), " "), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column named several times inside an array lambda would otherwise be
    computed again for every element.
    """
    return F.transform(F.array(value), body)[0]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a written table for broadcast if its row count allows it.

    Beyond the bound Spark joins by shuffle and splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def look_up(rows: DataFrame, table: DataFrame, key: str, rows_per_key: str) -> DataFrame:
    """Join ``rows`` with the one row of ``table`` that has their key.

    ``rows_per_key`` names the column of ``table`` that counts the key's rows.
    Hot keys are looked up in a broadcast table of at most ``1 / HOT_SHARE``
    rows, so no task receives all rows of one key.  Both inputs should be
    written tables, since each is read twice.
    """
    total = table.agg(F.sum(rows_per_key)).first()[0] or 0
    is_hot = F.col(rows_per_key) >= F.lit(max(1.0, total * HOT_SHARE))
    hot = F.broadcast(table.where(is_hot).drop(rows_per_key))
    rest = table.where(~is_hot).drop(rows_per_key)
    return (rows.join(hot, key, "inner")
            .unionByName(rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key, "inner")))
