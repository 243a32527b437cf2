"""Bootstrap resamples drawn from counts of equal rows.

Rows that contribute alike to a statistic are counted first.  A resample of all
rows, drawn with replacement, then needs one random count per distinct row, so
its work follows the number of distinct values and not the number of rows.  The
counts are exact multinomial draws: the rows of a resample are first divided
among up to ``MAX_PARTS`` parts of the table, then within each part by its own
task.  Every task derives the first division from the same seed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PARTS = 256
ROWS_PER_PART = 2048
BLOCK = 1024  # distinct rows whose counts are drawn together


def resampled_counts(counts: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks ``(rows, drawn)``: how often each resample of the given sizes has each row."""
    left, sizes = int(counts.sum()), sizes.copy()
    for begin in range(0, len(counts), BLOCK):
        rows = slice(begin, begin + BLOCK)
        total = int(counts[rows].sum())
        here = sizes if total == left else rng.binomial(sizes, total / left)
        yield rows, rng.multinomial(here, counts[rows] / total)
        sizes, left = sizes - here, left - total


def parts_for(n_distinct: int) -> int:
    """Number of parts for a table with this many distinct rows."""
    return max(1, min(MAX_PARTS, math.ceil(n_distinct / ROWS_PER_PART)))


def resample(cells: DataFrame, by: str, part: Column, summarise: Callable[[pd.DataFrame, Iterator], dict[str, np.ndarray]],
             outputs: list[str], n_resamples: int, seed: int) -> DataFrame:
    """``(by, part, resample, *outputs)``: a summary of each part of each resample.

    ``cells`` has a positive count ``n`` per distinct row and should be a
    written table, since it is read twice.  Each group of ``by`` is resampled on
    its own.  ``summarise`` gets a part's rows and the blocks of
    :func:`resampled_counts` and returns one array per output, with a value for
    each resample; the caller combines the parts.
    """
    cells = cells.withColumn("part", part.cast("int"))
    totals: dict[str, dict[int, int]] = {}
    for row in cells.groupBy(by, "part").agg(F.sum("n").alias("n")).orderBy(by, "part").collect():
        totals.setdefault(row[by], {})[row["part"]] = row["n"]

    def draw(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        group, own = key
        sizes = np.array(list(totals[group].values()))
        name = zlib.crc32(str(group).encode())
        shares = np.random.default_rng([seed, name]).multinomial(sizes.sum(), sizes / sizes.sum(), n_resamples)
        rows = rows.sort_values([c for c in rows.columns if c not in (by, "part")], ignore_index=True)
        blocks = resampled_counts(rows["n"].to_numpy(), shares[:, list(totals[group]).index(own)],
                                  np.random.default_rng([seed, name, own + 1]))
        return pd.DataFrame({by: group, "part": own, "resample": np.arange(n_resamples), **summarise(rows, blocks)})

    schema = f"{by} string, part int, resample int, " + ", ".join(f"{c} double" for c in outputs)
    return cells.groupBy(by, "part").applyInPandas(draw, schema)
