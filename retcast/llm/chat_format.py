"""Conversations as single training texts with a loss mask.

Each turn becomes ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Control strings inside a text are escaped and
can be restored.  The output is assembled in columns: segment lengths give
offsets, offsets give scatter indices, and headers and contents are copied into
one Arrow buffer that is allocated once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

START, END = b"<|im_start|>", b"<|im_end|>\n"
# Conversations are assembled once this many text bytes have been gathered.
CHUNK_BYTES = 8 << 20
# Longer texts are copied as a slice, which needs no index per byte.
SLICE_BYTES = 1 << 16

TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which ``<|`` cannot occur: one backslash more before the bar."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def _escape_role(role: str) -> bytes:
    plain = role.replace("\\", "\\\\").replace("\n", "\\n")
    return escape(pa.array([plain], pa.string()))[0].as_py().encode()


def _unescape_role(role: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescape(role), flags=re.S)


def scatter(target: np.ndarray, at: np.ndarray, source: np.ndarray, start: np.ndarray, length: np.ndarray) -> None:
    """Copy ``source[start:start+length]`` to ``target[at:at+length]`` for every segment."""
    long = length > SLICE_BYTES
    for a, s, n in zip(at[long], start[long], length[long]):
        target[a:a + n] = source[s:s + n]
    at, start, length = at[~long], start[~long], length[~long]
    ends = np.cumsum(length)
    for first in range(0, len(length), 4096):
        part = slice(first, first + 4096)
        n = length[part]
        inside = np.arange(n.sum()) - np.repeat(ends[part] - n - (ends[first] - length[first]), n)
        target[np.repeat(at[part], n) + inside] = source[np.repeat(start[part], n) + inside]


def assemble(turns: pa.Table, key: str, first: np.ndarray, loss_role: str) -> pa.RecordBatch:
    """Format whole conversations; ``first`` has the index of each one's first turn."""
    texts = escape(turns["text"].combine_chunks().fill_null("").cast(pa.large_string()))
    text_at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    text_bytes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    roles = turns["role"].combine_chunks().fill_null("").dictionary_encode()
    codes = roles.indices.to_numpy(zero_copy_only=False)
    headers = [START + _escape_role(r) + b"\n" for r in roles.dictionary.to_pylist()]
    marks = np.frombuffer(b"".join(headers) + END, np.uint8)
    header_length = np.array([len(h) for h in headers], np.int64)
    header_start = np.cumsum(header_length) - header_length

    head, body = header_length[codes], np.diff(text_at)
    size = head + body + len(END)
    turn_at = np.concatenate([[0], np.cumsum(size)])
    buffer = pa.allocate_buffer(int(turn_at[-1]))
    target = np.frombuffer(buffer, np.uint8)
    scatter(target, turn_at[:-1], marks, header_start[codes], head)
    scatter(target, turn_at[:-1] + head, text_bytes, text_at[:-1], body)
    scatter(target, turn_at[:-1] + head + body, marks,
            np.full(len(size), len(marks) - len(END)), np.full(len(size), len(END)))

    bounds = np.append(first, len(size))
    formatted = pa.StringArray.from_buffers(
        len(first), pa.py_buffer(turn_at[bounds].astype(np.int32)), buffer)
    learned = np.array([r == loss_role for r in roles.dictionary.to_pylist()], bool)[codes]
    base = np.repeat(turn_at[first], np.diff(bounds))
    begin = (turn_at[:-1] + head - base)[learned]
    spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(begin + body[learned])], ["begin", "end"])
    n_learned = np.concatenate([[0], np.cumsum(learned)])[bounds].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [turns[key].combine_chunks().take(pa.array(first)), pa.array(np.diff(bounds)), formatted,
         pa.ListArray.from_arrays(pa.array(n_learned), spans)], [key, "n_turns", "formatted", "loss_spans"])


def _first_turns(keys: pa.ChunkedArray) -> np.ndarray:
    """Index of the first row of every run of equal keys; nulls are equal."""
    codes = keys.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))


def format_chats(turns: DataFrame, key: str = "conv_id", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``(key, n_turns, formatted, loss_spans)``.

    ``turns`` has the key, ``turn``, ``role`` and ``text``; further columns are
    ignored.  ``loss_spans`` are byte ranges of ``formatted`` that hold the
    texts of ``loss_role``, in order.  Turns are ordered by number, then role
    and text; repeated rows stay.  Null roles and texts are empty, and turns
    without a key form one conversation.  An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        gathered = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            gathered += batch.nbytes
            if gathered >= CHUNK_BYTES:
                table = pa.Table.from_batches(waiting)
                first = _first_turns(table[key])
                if len(first) > 1:  # the last conversation may go on in the next batch
                    yield assemble(table.slice(0, first[-1]), key, first[:-1], loss_role)
                    waiting = table.slice(first[-1]).to_batches()
                    gathered = sum(b.nbytes for b in waiting)
        if waiting:
            table = pa.Table.from_batches(waiting)
            yield assemble(table, key, _first_turns(table[key]), loss_role)

    span = T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([turns.schema[key], T.StructField("n_turns", T.LongType()),
                           T.StructField("formatted", T.StringType()),
                           T.StructField("loss_spans", T.ArrayType(span))])
    return (turns.select(key, "turn", "role", "text").repartition(key)
            .sortWithinPartitions(key, "turn", "role", "text").mapInArrow(run, schema))


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Roles and texts of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]
