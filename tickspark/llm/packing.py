"""Packing of token sequences by harmonic classes.

Token ids of a document are cut into full sequences and a rest. The rest is cut
into pieces of half, a quarter, an eighth, ... of a sequence. Each of these
reciprocals is a class of its own: a sequence takes exactly 2, 4, 8, ... pieces
of a class, so it is full without any search for a fit. Every task fills its
own sequences and keeps only those it has open, at most one for each class, so
nothing is shuffled and memory does not grow. What is open at the end of a task
goes together, longest pieces first, which fills further sequences; the last
tokens form sequences whose lengths are powers of two and need no padding.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.words import BYTE_LEVEL_PATTERN, letters_to_bytes


class TextEncoder:
    """Token ids by a byte-level tokenizer file, as little-endian unsigned 32-bit integers.

    The result is that of the ``tokenizers`` library without added special
    tokens. Texts are encoded whole: looking up remembered words takes longer where
    many words are rare.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {letters_to_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coding = tiktoken.Encoding("texts", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self.coding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def pieces(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of full sequences, then of halves, quarters, ... for the rest."""
    at = 0
    while length - at >= capacity:
        yield at, capacity
        at += capacity
    part = capacity // 2
    while at < length:
        if length - at >= part:
            yield at, part
            at += part
        part //= 2


class Sequences:
    """The open sequences of one task, one for each class of piece lengths."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity = capacity
        self.next_id = first_id
        self.open: dict[int, list] = {}

    def add(self, length: int, piece: tuple) -> Iterator[tuple]:
        """Take a piece; when its sequence is full, yield its pieces with sequence id and offset."""
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) * length == self.capacity:
            yield from self._close([(length, p) for p in self.open.pop(length)])

    def end(self) -> Iterator[tuple]:
        """The pieces that are left, in full sequences and then in powers of two."""
        left = [(n, p) for n in sorted(self.open, reverse=True) for p in self.open[n]]
        self.open = {}
        rest, size = sum(n for n, _ in left), self.capacity
        while left:
            while size > rest:
                size //= 2
            taken, i = 0, 0
            while taken < size:  # ends exactly: lengths are powers of two and never increase
                taken += left[i][0]
                i += 1
            yield from self._close(left[:i])
            left, rest = left[i:], rest - size

    def _close(self, members: list) -> Iterator[tuple]:
        offset = 0
        for length, piece in members:
            yield (*piece, self.next_id, offset)
            offset += length
        self.next_id += 1


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``capacity`` tokens (a power of two) from all rows of ``docs``.

    A row's tokens are the ids of its text by the tokenizer file, then
    ``end_id``; a null text counts as empty. Returns one row for each piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``ids`` (binary,
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Repeated rows are packed each for itself.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    schema = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    types = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in (c.split()[0] for c in schema.split(", "))])
    end = struct.pack("<I", end_id)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        sequences = Sequences(capacity, TaskContext.get().partitionId() << 40)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types.types, strict=True)], schema=types)

        for batch in batches:
            full = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.encode(text) + end
                n = len(ids) // 4
                for start, length in pieces(n, capacity):
                    full += sequences.add(length, (doc_id, start, ids[4 * start : 4 * (start + length)], n))
            if full:
                yield rows(full)
        if left := list(sequences.end()):
            yield rows(left)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(fill, schema)
