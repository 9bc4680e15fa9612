"""Byte-level BPE encoding that encodes each distinct word of the corpus once.

Documents are dealt to blocks, compressed. A block lists its distinct words, and the
lists, not the single occurrences, are dealt again to groups by a hash of the word.
All blocks' copies of a word meet in one group, where it is encoded once, and its ids
are joined back to every block that asked, in the order of the block's list. The block
then puts its documents together, position by position. Decoding joins ids with the
table of token bytes, whose size the vocabulary fixes.

A block writes a row for each group that it has words for, ``MOST_GROUPS`` at most, so
the rows grow no faster than the corpus. Where that makes groups large, they are still
read row by row: only the words remembered are bounded, and one met again after it was
forgotten is encoded again.

Words are the pieces of ``words.split_words``: every match of the split pattern
lies within one of them.
"""

from __future__ import annotations

import base64
import struct
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.words import BYTE_LEVEL_PATTERN, split_words

#: Text bytes in one block of documents, and text bytes for each group of words.
BLOCK_BYTES, GROUP_BYTES = 16_000_000, 64_000_000
#: Groups that one block deals its words to, and memory for the words that a task remembers.
MOST_GROUPS, KNOWN_BYTES = 16_384, 400_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and a number on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _block_words(block: pa.Table) -> tuple[list[int | None], list[list[str]], list[str]]:
    """Ids of a block's documents, their words in order, and the distinct words, sorted."""
    ids = [i for part in block.column("doc_ids").to_pylist() for i in part]
    cut = [split_words(t.decode()) for part in block.column("texts") for t in _unpacked(part.as_py())]
    return ids, cut, sorted(set().union(*cut))


def _group_of(word: bytes, groups: int) -> int:
    return xxhash.xxh32_intdigest(word) % groups


def _packed(parts: list[bytes]) -> bytes:
    """Byte strings with their lengths in front, compressed."""
    return zstandard.compress(struct.pack(f"<I{len(parts)}I", len(parts), *map(len, parts)) + b"".join(parts))


def _unpacked(data: bytes) -> list[bytes]:
    data = zstandard.decompress(data)
    (n,) = struct.unpack_from("<I", data)
    at, parts = 4 * (n + 1), []
    for length in struct.unpack_from(f"<{n}I", data, 4):
        parts.append(data[at : at + length])
        at += length
    return parts


def in_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """``block``, ``doc_ids`` and compressed ``texts``: the documents dealt to ``blocks``, each block in one or more rows."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.pmod(F.xxhash64("doc_id", text), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long"), text.cast("binary").alias("text"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = defaultdict(lambda: ([], []))
            for block, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                members[block][0].append(doc_id)
                members[block][1].append(text)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(members, pa.int64()), pa.array([i for i, _ in members.values()], pa.list_(pa.int64())),
                    pa.array([_packed(t) for _, t in members.values()], pa.binary()),
                ],
                ["block", "doc_ids", "texts"],
            )

    return rows.mapInArrow(dealt, "block long, doc_ids array<long>, texts binary")


def distinct_words(blocks: DataFrame, groups: int) -> DataFrame:
    """``block``, ``group`` and compressed ``words``: each block's distinct words, sorted, for every group that has some."""

    def listed(block: pa.Table) -> pa.Table:
        _, _, words = _block_words(block)
        dealt = defaultdict(list)
        for word in words:
            coded = word.encode()
            dealt[_group_of(coded, groups)].append(coded)
        return pa.table({
            "block": pa.repeat(block.column("block")[0], len(dealt)), "group": pa.array(dealt, pa.int32()),
            "words": pa.array([_packed(w) for w in dealt.values()], pa.binary()),
        })

    return blocks.groupBy("block").applyInArrow(listed, "block long, group int, words binary")


def encode(docs: DataFrame, ranks_path: str, pattern: str = BYTE_LEVEL_PATTERN) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` (binary) of every row.

    Ids are those of the ``tiktoken`` library without special tokens; a null
    text counts as empty, and an empty text has no ids. ``decoded`` holds the bytes
    that the ids stand for. Repeated rows come back as often as they are in ``docs``,
    an empty table gives no rows, and other columns are left out. Texts of any length
    are encoded whole; a block holds at least one, so the longest must fit in a task.
    """

    size = docs.agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))))).first()[0] or 0
    groups = min(MOST_GROUPS, 1 + size // GROUP_BYTES)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        known: dict[bytes, bytes] = {}
        held = 0
        for batch in batches:
            for block, group, words in zip(*batch.columns, strict=True):
                answers = []
                for word in _unpacked(words.as_py()):
                    coded = known.get(word)
                    if coded is None:
                        ids = coding.encode_ordinary(word.decode())
                        coded = struct.pack(f"<{len(ids)}I", *ids)
                        held += 200 + len(word) + len(coded)  # two objects and their place in the table
                        if held > KNOWN_BYTES:
                            known.clear()
                            held = 0
                        known[word] = coded
                    answers.append(coded)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()], pa.int64()), pa.array([group.as_py()], pa.int32()), pa.array([_packed(answers)], pa.binary())],
                    ["block", "group", "ids"],
                )

    def assembled(block: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, cut, words = _block_words(block)
        waiting = {g.as_py(): iter(_unpacked(i.as_py())) for g, i in zip(answers.column("group"), answers.column("ids"), strict=True)}
        ids_of = {word: next(waiting[_group_of(word.encode(), groups)]) for word in words}
        token_bytes = {i: t for t, i in read_ranks(ranks_path).items()}
        ids = [b"".join([ids_of[w] for w in doc]) for doc in cut]
        decoded = [b"".join([token_bytes[i] for i in struct.unpack(f"<{len(d) // 4}I", d)]) for d in ids]
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.binary())})

    blocks = in_blocks(docs, 1 + size // BLOCK_BYTES)
    together = distinct_words(blocks, groups).repartition("group").sortWithinPartitions("group")
    answers = together.mapInArrow(encoded, "block long, group int, ids binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(assembled, "doc_id long, ids binary, decoded binary")
