"""Compression of embedding vectors into short codes (product quantisation), in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its codebook.  Codebooks are learned from all vectors.

All arithmetic is exact.  Parts and entries are padded with zeros to a power of
two and go through an integer Walsh-Hadamard transform, which multiplies
squared distances by the padded length and nothing else.  The squared
differences are added up in sequency order, the slowly changing patterns
first; an entry is dropped as soon as its partial sum exceeds the whole
distance of the best guess.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retcast.llm.inputs import broadcast_if_small, stage

SCALE = 1024
N_PARTS = 4
N_ENTRIES = 256
ROUNDS = 4
# Vectors compared with a codebook at once.
CHUNK = 1024
# Coefficients that are added up before entries are dropped for the first time.
FIRST_COEFFICIENTS = 4


@cache
def sequency_order(n: int) -> np.ndarray:
    """Order of the rows of the Hadamard matrix of size ``n`` by their number of sign changes."""
    rows = np.eye(n, dtype=np.int64)
    return np.argsort((np.diff(_butterflies(rows), axis=1) != 0).sum(axis=1))


def _butterflies(x: np.ndarray) -> np.ndarray:
    step = 1
    while step < x.shape[-1]:
        pairs = x.reshape(*x.shape[:-1], -1, 2, step)
        low, high = pairs[..., 0, :], pairs[..., 1, :]
        x = np.stack([low + high, low - high], axis=-2).reshape(x.shape)
        step *= 2
    return x


def walsh_hadamard(parts: np.ndarray) -> np.ndarray:
    """Transform of whole numbers along the last axis, padded with zeros, in sequency order."""
    n = 1 << (parts.shape[-1] - 1).bit_length()
    padded = np.zeros((*parts.shape[:-1], n), np.int64)
    padded[..., :parts.shape[-1]] = parts
    return _butterflies(padded)[..., sequency_order(n)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and the squared distance to it.

    Both inputs are transformed already.  The lower entry wins a tie.
    """
    n = parts.shape[1]
    nearest, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for begin in range(0, len(parts), CHUNK):
        x = parts[begin:begin + CHUNK]
        seen = min(FIRST_COEFFICIENTS, n)
        sums = np.zeros((len(x), len(entries)), np.int64)
        for k in range(seen):
            sums += (x[:, k, None] - entries[None, :, k]) ** 2
        guess = sums.argmin(axis=1)
        bound = ((x - entries[guess]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= bound[:, None])
        sums = sums[row, entry]
        while seen < n:
            upto = min(2 * seen, n)
            sums += ((x[row, seen:upto] - entries[entry, seen:upto]) ** 2).sum(axis=1)
            left = sums <= bound[row]
            row, entry, sums, seen = row[left], entry[left], sums[left], upto
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(sums, starts)
        first = np.flatnonzero(sums == least[row])
        nearest[begin + row[first][::-1]] = entry[first][::-1]
        distance[begin:begin + len(x)] = least // n
    return nearest, distance


def largest_component(width: int) -> int:
    """Largest whole number for which squared distances of transformed parts fit in 64 bits."""
    return min(math.isqrt(2 ** 61 // (width * (1 << (width - 1).bit_length()))), 2 ** 31 - 1)


def whole_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Usable vectors in whole numbers, written as a table, and the length of a part.

    A vector with a null or non-finite component is left out.  Vectors that
    are shorter than the longest one are continued with zeros.
    """
    usable = F.col("vector").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(usable)
    width = math.ceil(max(kept.agg(F.max(F.size("vector"))).first()[0] or 0, 1) / N_PARTS)
    limit = largest_component(width)
    missing = F.array_repeat(F.lit(0.0).cast("double"), F.lit(width * N_PARTS) - F.size("vector"))
    whole = F.transform(F.concat(F.col("vector"), missing), lambda x: F.greatest(
        F.least(F.floor(F.greatest(F.least(x * SCALE, F.lit(2.0 ** 40)), F.lit(-2.0 ** 40))), F.lit(limit)),
        F.lit(-limit)).cast("int"))
    return stage(kept.select("vec_id", "label", whole.alias("whole")), "whole_vectors"), width


def _parts_of(batch: pa.RecordBatch, width: int) -> np.ndarray:
    flat = batch.column("whole").flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(-1, N_PARTS, width)


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts assigned to them.

    Every task adds up its own vectors first; the result is as large as the codebooks.
    """
    n_entries, width = codebooks.shape[1:]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_PARTS, n_entries, width), np.int64)
        count = np.zeros((N_PARTS, n_entries), np.int64)
        entries = walsh_hadamard(codebooks)
        for batch in batches:
            parts = _parts_of(batch, width)
            for p in range(N_PARTS):
                nearest, _ = nearest_entries(walsh_hadamard(parts[:, p]), entries[p])
                np.add.at(total[p], nearest, parts[:, p])
                count[p] += np.bincount(nearest, minlength=n_entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32),
                                          "n": count[part, entry], "sums": list(total[part, entry])})

    per_task = vectors.select("whole").mapInArrow(sums, "part int, entry int, n long, sums array<long>")
    totals = (per_task.select("part", "entry", "n", F.posexplode("sums").alias("position", "value"))
              .groupBy("part", "entry", "position")
              .agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")))
    moved = codebooks.copy()
    for r in totals.collect():
        moved[r["part"], r["entry"], r["position"]] = int(r["total"]) // r["n"]
    return moved


def compress_vectors(vectors: DataFrame, n_entries: int = N_ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Code and error of every usable vector, and the codebooks.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (array of numbers).
    Components are multiplied by ``SCALE`` and rounded down.  The codebooks
    start with the parts of the ``n_entries`` vectors with the smallest ids
    and move ``rounds`` times to the means of their parts; an entry that no
    part is nearest to stays.  Returns ``(vec_id, label, code, error)`` with
    two hex digits per part in ``code`` (``n_entries`` is 256 at most) and the
    squared distance to the entries as ``error``.

    Vectors without an id are coded but start no entry.  Rows with the same id
    count one by one, in the order of their components.  Components beyond
    :func:`largest_component` (tens of thousands for usual lengths) count as
    that number.  Without a usable vector the result is empty.
    """
    whole, width = whole_vectors(vectors)
    first = whole.where(F.col("vec_id").isNotNull()).orderBy("vec_id", "whole").limit(n_entries).select("whole").collect()
    starts = [r["whole"] for r in first] or [[0] * width * N_PARTS]
    codebooks = np.array(starts, np.int64).reshape(-1, N_PARTS, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = _next_codebooks(whole, codebooks)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = walsh_hadamard(codebooks)
        for batch in batches:
            parts = _parts_of(batch, width)
            found = [nearest_entries(walsh_hadamard(parts[:, p]), entries[p]) for p in range(N_PARTS)]
            numbers = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "code": pa.array([row.tobytes().hex() for row in numbers], pa.string()),
                "error": sum(distance for _, distance in found)})

    kinds = dict(whole.dtypes)
    return whole.mapInArrow(codes, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, written as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the summed error of all vectors with the same label (nulls together)."""
    coded = stage(coded, "vector_codes")
    totals = stage(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
