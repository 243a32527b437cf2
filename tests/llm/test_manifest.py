"""The manifest equals one built record by record, and only changed records fail the check."""

from __future__ import annotations

import hashlib
import random

import pytest

from retcast.llm import manifest

SCHEMA = "group string, key long, leaf string, presented string"


def _hash(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _up(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of nodes, and the siblings of each node with its side, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in members[at]:
                    paths[i].append(([nodes[j] for j in run if j < at], [nodes[j] for j in run if j > at]))
        members = [[i for at in run for i in members[at]] for run in runs]
        nodes = [_hash([nodes[j] for j in run]) for run in runs]
    return nodes[0], paths


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in order:
        groups[g].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
    subroots = [_up([r[2] for r in groups[g]]) for g in order]
    root, upper = _up([s for s, _ in subroots])
    out = []
    for g, (subroot, paths), above in zip(order, subroots, upper):
        for row, path in zip(groups[g], paths):
            node = row[3] or row[2]
            for left, right in path + above:
                node = _hash([*left, node, *right])
            proof = _hash([x for left, right in path + above for x in left + right])
            out.append((row[1], row[2], subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def made_up_records(sizes: dict, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for group, n in sizes.items():
        for key in rng.sample(range(-3 * n, 50 * n + 5), n):
            rows.append((group, key, _hash([str(group), str(key)]), _hash(["changed"]) if rng.random() < 0.3 else None))
    return rows


CASES = {
    "one record": {"a": 1},
    "several trees": {"b": 730, "a": 729, None: 4, "": 3, "é": 1, "z": 2200},
    "many trees": {f"host{i}": 1 + i % 4 for i in range(800)},
}


@pytest.mark.parametrize("case", CASES)
def test_manifest_equals_brute_force(spark, case):
    rows = made_up_records(CASES[case])
    found = [tuple(r) for r in manifest.verify_records(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == brute_force(rows)


def test_wide_keys_missing_keys_and_repeated_rows(spark):
    wide = [2 ** 63 - 1, -2 ** 63, 0, -1, 63, 64, 2 ** 40, 2 ** 40 + 1]
    rows = [("a", key, _hash([str(key)]), None) for key in wide]
    rows += [("a", None, _hash(["none", str(i)]), None) for i in range(40)]
    rows += [("a", 63, _hash(["63", str(i)]), _hash(["x"]) if i % 2 else None) for i in range(30)]
    rows += rows[:3] * 2
    found = [tuple(r) for r in manifest.verify_records(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == brute_force(rows)


def test_empty_table(spark):
    assert manifest.verify_records(spark.createDataFrame([], SCHEMA)).collect() == []


def test_record_digest_tells_nulls_and_borders_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "c"), (None, "c"), ("", "ü")]
    found = [r[0] for r in spark.createDataFrame(rows, "x string, y string").select(
        manifest.record_digest("x", "y")).collect()]
    written = ["2:ab1:c", "1:a2:bc", "-3:abc", "1:-1:c", "-1:c", "0:2:ü"]
    assert found == [hashlib.sha256(w.encode()).hexdigest() for w in written]
