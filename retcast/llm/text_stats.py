"""Counts that describe the form of a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retcast.llm.inputs import SPACES, bind, replace_each, words_of

SYMBOLS = "[#*$%&|<>]"


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a regular-expression class the text has."""
    return F.regexp_count(text, F.lit(characters)).cast("long")


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """Words that lie in a window of ``width`` words found more than once in the text.

    Words are hashed once and each window is the hash of its word hashes, so
    windows are compared by 64 bits.  Only texts with a repeated window sort
    their windows.
    """
    def windows(h: Column) -> Column:
        firsts = F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0)))
        return F.transform(firsts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        twice = bind(placed, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        none = F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(starts, none, lambda acc, at: F.struct(
            at.alias("last"), (acc["n"] + F.least(F.lit(width), at - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    hashes = bind(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                .otherwise(covered(h)))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def form_counts(text: Column) -> Column:
    """Struct of the counts that quality rules and quality features use.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``n_distinct_words``.  A null text
    counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    return bind(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(replace_each(text, SPACES, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words")))
