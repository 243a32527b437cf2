"""Toxicity scores: held-out accuracy on made-up insults, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from retcast.llm import toxicity

# Invented words, so that the test needs no real insults.
BAD = ["grumblork", "snivelwit", "blatherskonk"]
GOOD = ["river", "garden", "window", "letter", "yellow", "morning", "paper", "market", "bridge", "winter"]


def made_up_documents(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(GOOD, k=rng.randint(5, 200))
        if i % 5 == 0:
            # Endings differ, so whole words would not do.
            words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", "s", "ish", "ERY"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up_documents(600, 1)
    return toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int").drop("toxic"),
                                 spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))


def test_held_out_documents(spark, model):
    rows = made_up_documents(400, 2)
    # One insult at the far end of a very long text still counts, and a long clean text stays clean.
    long = " ".join(GOOD * 60_000)
    rows += [(1000, long + " " + BAD[0], 1), (1001, long, 0)]
    scores = {r["doc_id"]: r["score"] for r in model.score(
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    assert all((scores[i] >= 0.3) == (y == 1) for i, _, y in rows)


def test_null_empty_and_repeated_rows(spark, model):
    rows = [(1, None), (2, ""), (3, " \n "), (None, BAD[1]), (4, BAD[1]), (4, BAD[1])]
    found = model.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 6 and all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["doc_id"] in (1, 2, 3)}) == 1
    assert len({r["score"] for r in found if r["doc_id"] in (4, None)}) == 1


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 0), (3, None)], [(1, 1)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert len({r["score"] for r in model.score(docs).collect()}) == 1


def test_ngrams_do_not_depend_on_windows(monkeypatch):
    text = " ".join(GOOD * 5) + "\U0001F600 İstanbul"
    whole = np.unique(np.concatenate(list(toxicity.ngram_keys(text))))
    expected = {f" {text} "[i:i + n].lower() for n in toxicity.LENGTHS for i in range(len(text) + 3 - n)}
    monkeypatch.setattr(toxicity, "WINDOW", 7)
    assert (np.unique(np.concatenate(list(toxicity.ngram_keys(text)))) == whole).all()
    assert len(whole) >= len(expected) - 3
