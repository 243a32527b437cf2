"""Benchmark passages inside documents, found by q-grams and verified by alignment.

If an item of ``m`` characters occurs with at most ``k`` edits, the item and the
place share at least ``m + 1 - q (k + 1)`` q-grams, all on diagonals (position in
the document minus position in the item) that differ by at most ``k``.  Shared
q-grams are therefore counted in overlapping bands of diagonals; bands that
reach the bound are aligned with the item, and only alignments within the
edit budget count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Q = 8
EDIT_SHARE = 0.1
# Shorter items occur by chance and show no leak.
MIN_ITEM_CHARS = 32
# The benchmark is searched in blocks of about this many characters, so that a
# task's index stays small however large the benchmark is.
BLOCK_CHARS = 4_000_000
# Longer documents are searched in overlapping windows.
WINDOW_CHARS = 1 << 22
FILTER_BITS = 22


def codes_of(text: str) -> np.ndarray:
    """Code points without regard to case; every white space is a space.

    The result has one entry per character, so places refer to ``text``.
    """
    lower = text.lower()
    if len(lower) != len(text):  # a few letters have a longer lower case
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where((codes >= 9) & (codes <= 13), 32, codes).astype(np.uint64)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    n = max(0, len(codes) - Q + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(Q):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    return hashes


FAR = 1 << 30


def band_costs(item: np.ndarray, place: np.ndarray, low: int, high: int, start: int | None = None) -> np.ndarray:
    """Fewest edits between ``item`` and a part of ``place``, for each diagonal the part ends on.

    Only diagonals ``low`` to ``high`` are visited.  The part may begin on any
    of them, or only on diagonal ``start``.
    """
    width = high - low + 1
    steps = np.arange(width)
    padded = np.full(len(item) + width - 1, np.uint64(1 << 40))  # matches nothing
    first, last = max(0, low), max(0, low, min(len(place), low + len(padded)))
    padded[first - low:last - low] = place[first:last]
    differs = np.lib.stride_tricks.sliding_window_view(padded, width) != item[:, None]
    cost = np.zeros(width + 1, np.int64) if start is None else np.append(np.abs(steps + low - start), 0)
    if start is not None:
        cost[:-1][steps + low < start] = FAR
    cost[-1] = FAR
    for row in differs:
        best = np.minimum(cost[:-1] + row, cost[1:] + 1)  # same place, or the item has one more character
        best -= steps
        np.minimum.accumulate(best, out=best)  # the place has further characters
        np.add(best, steps, out=cost[:-1])
    return cost[:-1]


def align(item: np.ndarray, place: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """``(begin, end, edits)`` of the best match in a band of diagonals, if within budget.

    The end comes from a forward pass and the begin from a pass back from it.
    """
    costs = band_costs(item, place, low, high)
    at = int(np.argmin(costs))
    edits = int(costs[at])
    if edits > budget:
        return None
    end = min(len(place), low + at + len(item))
    back = band_costs(item[::-1], place[max(0, end - len(item) - budget):end][::-1], -budget, budget, start=0)
    return max(0, end - (int(np.argmin(back)) - budget + len(item))), end, edits


@dataclass
class ItemIndex:
    """Q-grams of a block of benchmark items."""

    ids: list
    items: list[np.ndarray]

    def __post_init__(self):
        grams = [gram_hashes(x) for x in self.items]
        lengths = np.array([len(g) for g in grams], np.int64)
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), lengths)[order]
        self.at = (np.arange(len(every)) - np.repeat(np.cumsum(lengths) - lengths, lengths))[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        size = lengths + Q - 1
        self.budget = np.minimum((EDIT_SHARE * size).astype(np.int64), size // Q - 1)
        self.bound = size + 1 - Q * (self.budget + 1)

    def shared(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, position in the item and diagonal of every shared q-gram."""
        hashes = gram_hashes(codes)
        places = np.flatnonzero(self.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        found = np.searchsorted(self.grams, hashes[places])
        found[found == len(self.grams)] = 0
        hit = self.grams[found] == hashes[places]
        places, found = places[hit], found[hit]
        n = self.count[found]
        entry = np.repeat(self.first[found], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return self.item[entry], self.at[entry], np.repeat(places, n) - self.at[entry]

    def search(self, codes: np.ndarray) -> set[tuple[int, int, int, int]]:
        """``(item number, begin, end, edits)`` of every passage within its budget."""
        matches = set()
        if not len(self.grams) or len(codes) < Q:
            return matches
        item, at, diagonal = self.shared(codes)
        if not len(item):
            return matches
        low = int(diagonal.min())
        band = (diagonal - low) // (self.budget[item] + 1)
        # Bands are two strides wide and start at every stride: each q-gram is in two.
        keys = np.concatenate([(item << 40) + band + 1, (item << 40) + band])
        found, group, count = np.unique(keys, return_inverse=True, return_counts=True)
        enough = count >= self.bound[found >> 40]
        if enough.any():  # a q-gram that the document repeats counts once
            chosen = enough[group]
            once = np.unique(np.stack([group[chosen], np.tile(at, 2)[chosen]]), axis=1)[0]
            enough = np.bincount(once, minlength=len(found)) >= self.bound[found >> 40]
        for key in found[enough]:
            i = int(key >> 40)
            k = int(self.budget[i])
            start = low + (int(key & ((1 << 40) - 1)) - 1) * (k + 1)
            match = align(self.items[i], codes, start - k, start + 2 * (k + 1) + k, k)
            if match:
                matches.add((i, *match))
        return matches


def search_text(index: ItemIndex, text: str) -> list[tuple[int, int, int, int]]:
    """Matches in a whole text; of overlapping matches of an item the best stays."""
    codes = codes_of(text)
    overlap = 2 * max(map(len, index.items), default=0) + Q
    found = {(i, b + first, e + first, k) for first in range(0, max(1, len(codes)), WINDOW_CHARS)
             for i, b, e, k in index.search(codes[first:first + WINDOW_CHARS + overlap])}
    best: list[tuple[int, int, int, int]] = []
    for match in sorted(found, key=lambda m: (m[0], m[3], m[1], m[2])):
        if not any(o[0] == match[0] and o[1] < match[2] and match[1] < o[2] for o in best):
            best.append(match)
    return best


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text",
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(key, item_key, begin, end, edits)`` of every benchmark passage in ``docs``.

    ``begin`` and ``end`` are character positions in the document.  A passage
    may differ from the item in a tenth of the item's characters; case and the
    kind of white space do not matter.  Null and empty texts have no passages;
    repeated items and documents each report theirs.
    """
    size = F.length(item_text)
    items = benchmark.where(size >= MIN_ITEM_CHARS).select(F.col(item_key).alias("id"), F.col(item_text).alias("t"))
    blocks = 1 + (items.agg(F.sum(F.length("t"))).first()[0] or 0) // block_chars
    schema = T.StructType([docs.schema[key], T.StructField(item_key, benchmark.schema[item_key].dataType),
                           T.StructField("begin", T.LongType()), T.StructField("end", T.LongType()),
                           T.StructField("edits", T.IntegerType())])
    context = docs.sparkSession.sparkContext

    def in_block(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == block).collect()
        shared = context.broadcast([(r["id"], r["t"]) for r in rows])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([i for i, _ in shared.value], [codes_of(t) for _, t in shared.value])
            for batch in batches:
                found = [(row, *match) for row, value in enumerate(batch.column(1)) if value.is_valid
                         for match in search_text(index, value.as_py())]
                rows, items, begin, end, edits = zip(*found) if found else [()] * 5
                ids = pa.array([i for i, _ in shared.value])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     ids.take(pa.array(items, pa.int64())) if len(ids) else pa.nulls(0, pa.int64()),
                     pa.array(begin, pa.int64()), pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                    schema.names)

        return docs.select(key, text).mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(in_block, range(blocks)))
