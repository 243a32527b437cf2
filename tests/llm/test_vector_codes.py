"""Vector codes equal plain product quantisation in whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from retcast.llm import vector_codes


def plain(rows: list[tuple], n_entries: int, rounds: int):
    kept = [(i, label, v) for i, label, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max(len(v) for *_, v in kept) // 4)
    whole = [[math.floor(1024 * x) for x in v] + [0] * (4 * width - len(v)) for *_, v in kept]
    parts = [[v[p * width:(p + 1) * width] for v in whole] for p in range(4)]
    order = sorted((i, v, n) for n, ((i, *_), v) in enumerate(zip(kept, whole)) if i is not None)[:n_entries]
    books = [[parts[p][n] for *_, n in order] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(4):
            groups = {}
            for part in parts[p]:
                groups.setdefault(nearest(part, books[p])[1], []).append(part)
            for k, members in groups.items():
                books[p][k] = [sum(x) // len(members) for x in zip(*members)]
    final = [[nearest(parts[p][n], books[p]) for p in range(4)] for n in range(len(kept))]
    return [(i, label, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f))
            for (i, label, _), f in zip(kept, final)], books


@pytest.mark.parametrize("dim,n", [(16, 300), (20, 120), (4, 90), (7, 5)])
def test_codes_equal_plain_quantisation(spark, dim, n):
    rng = np.random.default_rng(dim)
    rows = [(int(i), int(i) % 3 if i % 7 else None, [float(x) for x in np.float32(rng.normal(size=dim))])
            for i in rng.permutation(n)]
    rows += [rows[0], rows[1], (None, 1, rows[2][2]), (n, 2, None), (n + 1, 2, [None] * dim),
             (n + 2, 2, [float("nan")] * dim), (n + 3, 2, [float("-inf")] * dim), (n + 4, 2, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<float>").repartition(3)
    coded, books = vector_codes.compress_vectors(table, n_entries=40, rounds=3)
    expected, plain_books = plain(rows, 40, 3)
    assert books.tolist() == plain_books
    found = vector_codes.with_label_errors(coded).collect()
    assert sorted((tuple(r)[:4] for r in found), key=str) == sorted(expected, key=str)
    sums = {}
    for _, label, _, error in expected:
        sums[label] = sums.get(label, 0) + error
    assert all(r["label_error"] == sums[r["label"]] for r in found)


def test_transform_keeps_distances_and_orders_by_sign_changes():
    rng = np.random.default_rng(0)
    x, y = rng.integers(-10 ** 6, 10 ** 6, (2, 50, 12))
    a, b = vector_codes.walsh_hadamard(x), vector_codes.walsh_hadamard(y)
    assert (((a - b) ** 2).sum(axis=1) == 16 * ((x - y) ** 2).sum(axis=1)).all()
    rows = vector_codes.walsh_hadamard(np.eye(8, dtype=np.int64)).T
    assert (np.diff(rows, axis=1) != 0).sum(axis=1).tolist() == list(range(8))


def test_huge_components_and_no_vectors(spark):
    schema = "vec_id long, label int, vector array<double>"
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame(
        [(1, 0, [1e300, -1e300, 0.0, 0.0]), (2, 0, [0.0] * 4)], schema))
    assert sorted((r["code"], r["error"]) for r in coded.collect()) == [("00000000", 0), ("01010000", 0)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, 0, None)], schema))
    assert vector_codes.with_label_errors(coded).collect() == [] and books.shape[0] == 4
