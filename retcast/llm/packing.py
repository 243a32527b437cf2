"""Packing of tokenised documents into sequences of one length.

Documents are tokenised and packed where they lie, without a shuffle.  Each
task keeps a fixed number of open sequences.  A bitset has one bit for every
amount of free space that occurs among them, so the best fit, the open sequence
with the least space that suffices, is found with two bit operations.  When a
new sequence would exceed the number, the fullest one closes.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 1024
END_OF_DOCUMENT = 0
# Texts that are tokenised before their pieces are handed on.
BATCH_TEXTS = 256

# Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECES = T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def default_ranks() -> str:
    """Rank file of the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Tokenizer from the content of a rank file; the end-of-text mark is one token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=table,
                             special_tokens={END_OF_TEXT: len(table)})


class TokenIds:
    """Token ids of texts.

    The fast encoder gives up on very long runs of white space; such texts go
    through the slower one, which has the same vocabulary.
    """

    def __init__(self, ranks: bytes, vocabulary: str):
        self.fast, self.vocabulary = load_encoding(ranks), vocabulary
        self.slow: Tokenizer | None = None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or Tokenizer.from_str(self.vocabulary)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def cut(length: int, limit: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first may be short."""
    first = length % limit or min(length, limit)
    return [(0, first)] + [(s, limit) for s in range(first, length, limit)]


class OpenSequences:
    """Online best fit over a bounded number of open sequences."""

    def __init__(self, limit: int, max_open: int, first_id: int):
        self.limit, self.max_open, self.next_id = limit, max_open, first_id
        self.spaces = 0  # bit n: some open sequence has n free places
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.n_open = 0

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of at most ``limit`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.limit, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            if self.n_open == self.max_open:  # the fullest closes
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.limit - space


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", ranks_path: str | None = None,
                   limit: int = SEQUENCE_TOKENS, max_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pieces of documents and their places in sequences of ``limit`` tokens.

    Returns ``(key, piece, start, length, ids, sequence_id, offset)``; ``ids``
    has little-endian unsigned 32-bit token ids, and every document ends with
    id 0.  A document with more than ``limit`` tokens is cut into pieces.  A
    null text is empty and gives one piece with the end mark.  Repeated rows
    are packed each on their own; an empty table gives no rows.  ``ranks_path``
    names a rank file that has the vocabulary's ``.json`` file beside it.
    """
    ranks_path = ranks_path or default_ranks()
    with open(ranks_path, "rb") as ranks, open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as vocabulary:
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), vocabulary.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids = TokenIds(*files.value)
        sequences = OpenSequences(limit, max_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(first, BATCH_TEXTS)
                rows, columns = [], [[] for _ in PIECES]
                for row, value in enumerate(part.column(1)):
                    ids = np.append(token_ids(value.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), limit)):
                        rows.append(row)
                        values = (piece, start, length, ids[start:start + length].tobytes(), *sequences.place(length))
                        for column, v in zip(columns, values):
                            column.append(v)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64()))]
                    + [pa.array(c, t) for c, t in zip(columns, types)], [key, *PIECES.names])

    return docs.select(key, text).mapInArrow(run, T.StructType([docs.schema[key], *PIECES]))
