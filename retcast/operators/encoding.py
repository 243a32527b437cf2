"""Label-aware encodings: weight of evidence, target statistics, scaling.

Every encoder is a fit / transform pair, so it can be refitted inside a fold
and never sees the labels of the rows it is applied to.  Fitted state grows
with the number of levels (one row per customer for the customer WOE), so it
is kept as a DataFrame and joined, never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retcast.operators.enrich import LEVELS_MAX_ROWS, bounded_broadcast
from retcast.session import work_path
from retcast.sources.tables import save_and_reload

LABEL = "return"


def _levels_long(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(feature, level, label) rows: every column's value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in cols])
    stacked = df.select(F.col(label).alias("__y"),
                        F.explode(pairs.cast("array<struct<feature:string,level:string>>")).alias("__kv"))
    return stacked.select("__kv.feature", "__kv.level", "__y")


def level_counts(df: DataFrame, cols: Sequence[str], label: str = LABEL) -> DataFrame:
    """Returned and kept counts per (feature, level) in one aggregate.

    All columns are stacked and grouped once; partial aggregation keeps a hot
    level (a bestseller item) from reaching one reducer as raw rows.
    """
    return (_levels_long(df, cols, label)
            .groupBy("feature", "level")
            .agg(F.sum("__y").cast("long").alias("returned"),
                 F.sum(1 - F.col("__y")).cast("long").alias("kept")))


def attach_level(df: DataFrame, levels: DataFrame, column: str) -> DataFrame:
    """Left join of ``levels``, one row for each ``level`` (text) of ``column``; null is a level.

    A table of few levels is broadcast.  Larger ones, as of customers, are
    joined by shuffle; a further join by the same column needs no other one.
    """
    renamed = bounded_broadcast(levels, LEVELS_MAX_ROWS if column != "user_id" else 0).withColumnRenamed("level", "__lvl")
    return df.join(renamed, F.col(column).cast("string").eqNullSafe(F.col("__lvl")), "left").drop("__lvl")


def label_totals(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(returned, kept) totals of the table: two numbers, fitted once."""
    row = df.agg(F.sum(label).cast("long").alias("r"),
                 F.sum(1 - F.col(label)).cast("long").alias("k")).first()
    return int(row["r"] or 0), int(row["k"] or 0)


def woe_expr(r: Column, k: Column, tr: float | Column, tk: float | Column) -> Column:
    """Weight of evidence ``ln((R/TR) / (K/TK))``, positive when prone to return.

    A level with no kept lines uses ``ln((R*TK + TR) / TR)``, one with no
    returned lines ``ln(TK / (K*TR + TK))``; a level with neither gives 0.
    The totals may be numbers or columns (totals that differ per fold).
    """
    r = r.cast("double")
    k = k.cast("double")
    tr = tr.cast("double") if isinstance(tr, Column) else F.lit(float(tr))
    tk = tk.cast("double") if isinstance(tk, Column) else F.lit(float(tk))
    return (F.when((r == 0) & (k == 0), F.lit(0.0))
            .when(k == 0, F.log((r * tk + tr) / tr))
            .when(r == 0, F.log(tk / (k * tr + tk)))
            .otherwise(F.log((r / tr) / (k / tk))))


def woe_adjusted_expr(r: Column, k: Column, tr: float, tk: float) -> Column:
    """Zero-adjusted WOE of the kept class: ``ln((K'/TK) / (R'/TR))``.

    ``K' = max(K, 1)`` and ``R' = max(R, 1)``; totals are not adjusted.  The
    sign is opposite to :func:`woe_expr`.  Used for information value.
    """
    ka = F.greatest(k.cast("double"), F.lit(1.0))
    ra = F.greatest(r.cast("double"), F.lit(1.0))
    return F.log((ka / F.lit(float(tk))) / (ra / F.lit(float(tr))))


@dataclass
class WoeModel:
    """Fitted WOE table ``(feature, level, returned, kept, woe)``."""

    table: DataFrame
    cols: list[str]
    prefix: str = "woe_"

    def transform(self, df: DataFrame, names: dict[str, str] | None = None,
                  replace: bool = False) -> DataFrame:
        """Attach the training WOE of each column; an unseen level gets 0.

        One null-safe left join per column, see :func:`attach_level`.
        """
        names = names or {}
        out = df
        for c in self.cols:
            target = names.get(c, c if replace else f"{self.prefix}{c}")
            enc = self.table.where(F.col("feature") == c).select("level", F.col("woe").alias("__woe"))
            out = attach_level(out, enc, c).withColumn(target, F.coalesce(F.col("__woe"), F.lit(0.0))).drop("__woe")
        return out

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, cols: Sequence[str], prefix: str = "woe_") -> "WoeModel":
        return WoeModel(spark.read.parquet(path), list(cols), prefix)


@dataclass
class WoeEncoder:
    """Weight-of-evidence encoder for categorical columns."""

    cols: Sequence[str]
    label: str = LABEL
    prefix: str = "woe_"

    def fit(self, df: DataFrame) -> WoeModel:
        tr, tk = label_totals(df, self.label)
        counts = level_counts(df, self.cols, self.label)
        table = counts.withColumn("woe", woe_expr(F.col("returned"), F.col("kept"), tr, tk))
        return WoeModel(table, list(self.cols), self.prefix)


def information_value(df: DataFrame, cols: Sequence[str], label: str = LABEL) -> DataFrame:
    """Information value per feature from zero-adjusted WOE.

    ``iv = sum over levels of (K'/TK - R'/TR) * woe_adj``; null is a level.
    """
    tr, tk = label_totals(df, label)
    counts = level_counts(df, cols, label)
    ka = F.greatest(F.col("kept").cast("double"), F.lit(1.0))
    ra = F.greatest(F.col("returned").cast("double"), F.lit(1.0))
    term = (ka / F.lit(float(tk)) - ra / F.lit(float(tr))) * \
        woe_adjusted_expr(F.col("returned"), F.col("kept"), tr, tk)
    return (counts.groupBy("feature")
            .agg(F.count("*").cast("long").alias("levels"), F.sum(term).alias("iv")))


@dataclass
class TargetStatsModel:
    """Mean label and row count per level of one key, learned on labelled rows."""

    table: DataFrame
    key: str
    rate_name: str
    count_name: str

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.join(self.table, self.key, "left")
        return out.withColumn(self.count_name, F.coalesce(F.col(self.count_name), F.lit(0)).cast("long"))


def fit_target_stats(train: DataFrame, key: str, rate_name: str, count_name: str,
                     label: str = LABEL) -> TargetStatsModel:
    table = (train.groupBy(key)
             .agg(F.avg(F.col(label).cast("double")).alias(rate_name),
                  F.count("*").cast("long").alias(count_name)))
    return TargetStatsModel(table, key, rate_name, count_name)


@dataclass
class ScalerModel:
    """Column means and sample standard deviations of a training table."""

    stats: dict[str, tuple[float | None, float | None]]

    def transform(self, df: DataFrame, zero_constant: bool = True) -> DataFrame:
        """``(x - mean) / sd``; a constant column (sd 0 or undefined) becomes 0."""
        exprs = {}
        for c, (mean, sd) in self.stats.items():
            x = F.col(c).cast("double")
            if sd is None or sd == 0 or mean is None:
                exprs[c] = F.when(x.isNotNull(), F.lit(0.0)) if zero_constant else x
            else:
                exprs[c] = (x - F.lit(mean)) / F.lit(sd)
        return df.withColumns(exprs)


def fit_scaler(train: DataFrame, cols: Iterable[str]) -> ScalerModel:
    """One aggregate for all columns; the statistics are 2 numbers per column."""
    cols = list(cols)
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
                    *[F.stddev_samp(F.col(c).cast("double")).alias(f"s_{i}")
                      for i, c in enumerate(cols)]).first()
    return ScalerModel({c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)})


def standardize(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Z-scale columns with the table's own mean and sample sd."""
    return fit_scaler(df, cols).transform(df)


def one_hot_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Level positions for one-hot encoding, most frequent first.

    ``position`` is the 0-based rank by descending count, ties by level; the
    level table of one column is small (a few hundred rows), so the ranking
    window runs over the aggregated counts only.
    """
    from pyspark.sql import Window
    counts = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).cast("string").alias("level"))
                                            for c in cols])).alias("kv"))
              .select("kv.column_name", "kv.level")
              .groupBy("column_name", "level").agg(F.count("*").cast("long").alias("lines")))
    w = Window.partitionBy("column_name").orderBy(F.desc("lines"), F.asc("level"))
    return counts.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def out_of_fold_woe(df: DataFrame, cols: Sequence[str], fold: str = "fold", label: str = LABEL,
                    prefix: str = "woe_") -> DataFrame:
    """Each row's WOE per column, fitted on the rows of the other folds only.

    A row's own label never enters its encoding, so a model trained on these
    columns cannot read its labels back from them.  One aggregate gives the
    counts of all levels by fold; a level's counts in the other folds are its
    total minus its own fold, so no refit per fold is needed.  A level has one
    row with its WOE for each fold, however many rows it has in ``df``.  A
    level seen only in the row's own fold gets 0.
    """
    return attach_fold_woe(df, fold_levels(df, cols, fold, label), cols, fold, prefix)


def attach_fold_woe(df: DataFrame, levels: DataFrame, cols: Sequence[str], fold: str, prefix: str = "woe_") -> DataFrame:
    """Each row's WOE per column from the table of :func:`fold_levels`."""
    out = df
    for c in cols:
        enc = levels.where(F.col("feature") == c).select("level", F.col("woe").alias("__woe"))
        out = attach_level(out, enc, c).withColumn(f"{prefix}{c}", F.col("__woe")[F.col(fold)]).drop("__woe")
    return out


def fold_levels(df: DataFrame, cols: Sequence[str], fold: str, label: str) -> DataFrame:
    """``(feature, level, woe)``: for each fold that has the level, its WOE by the rows of the other folds.

    The counts are written, so that the lines are read once for all columns.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in cols])
    counts = (df.select(fold, F.col(label).alias("__y"), F.inline(pairs.cast("array<struct<feature:string,level:string>>")))
              .groupBy("feature", "level", fold)
              .agg(F.sum("__y").cast("long").alias("r"), F.sum(1 - F.col("__y")).cast("long").alias("k")))
    by_fold = save_and_reload(counts.groupBy("feature", "level").agg(
        F.sum("r").alias("r"), F.sum("k").alias("k"), F.collect_list(F.struct(F.col(fold).alias("fold"), "r", "k")).alias("own")),
        work_path(df.sparkSession, "fold_levels"))
    # Every line has one level of each column, so the levels of any column add up to all lines.
    totals = (by_fold.where(F.col("feature").isin(list(cols[:1]))).select(F.inline("own"))
              .groupBy("fold").agg(F.sum("r").alias("r"), F.sum("k").alias("k")).collect())
    r_all, k_all = (sum(row[c] or 0 for row in totals) for c in ("r", "k"))
    rest = {c: F.create_map(*[F.lit(x) for row in totals for x in (row["fold"], float(n - (row[c] or 0)))]) if totals else F.lit(None).cast(f"map<{dict(df.dtypes)[fold]},double>")
            for c, n in (("r", r_all), ("k", k_all))}
    woe = F.transform("own", lambda o: F.struct(o["fold"], woe_expr(
        F.col("r") - o["r"], F.col("k") - o["k"], rest["r"][o["fold"]], rest["k"][o["fold"]])))
    return by_fold.select("feature", "level", F.map_from_entries(woe).alias("woe"))
