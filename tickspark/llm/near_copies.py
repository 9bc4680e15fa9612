"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of the 64 bit positions of the hashes of a
text's word shingles, set if more than half of them set it. Texts are near
duplicates if few bits of their fingerprints differ.

Links are found through an inverted index on the bytes of the fingerprints. Two
fingerprints that differ in at most ``d`` bits differ in at most ``d`` of their
eight bytes, so they are sure to share ``8 - d`` bytes at the same positions. One
posting list for each byte and position would hold 1/256 of all fingerprints, so a
list here stands for one position fewer than the sure number, with their bytes.
For each pair that meets in a list, the positions with equal bytes are tallied;
pairs below the sure number are dropped, the others verified on their bits. Only
distinct fingerprints are indexed, however many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.llm.components import components
from tickspark.llm.tables import Scratch, free_names

SEED = 42
#: Shingles whose bits are unpacked at once.
BLOCK = 16_384


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of a UTF-8 text over shingles of ``words`` words, repeats included.

    ASCII letters are lower-cased, and ASCII white space separates words. A text
    with fewer words is one shingle, one without any has the fingerprint zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    spans = [tokens[i:] for i in range(min(words, len(tokens)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in zip(*spans, strict=False)], "<u8")
    if len(tokens) < words:
        hashes = hashes[:1]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (longs) of every row of ``docs``; a null text counts as empty."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t, words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(marks, pa.int64())], ["doc_id", "text_hash", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), _text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(mark, "doc_id long, text_hash long, fingerprint long")


def met_fingerprints(distinct: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs ``f`` < ``g`` of the distinct ``fingerprint`` values that share a posting list, and their ``tally``.

    ``tally`` is the number of positions at which they have equal bytes. A pair comes
    once, from the list of the first positions that it shares. ``bits`` is at most 7.
    """
    listed = max(1, 7 - bits)
    lists = list(combinations(range(8), listed))
    byte = [F.lit(0xFF << 8 * p if p < 7 else -(1 << 56)) for p in range(8)]
    keys = [reduce(Column.bitwiseOR, [byte[p] for p in places]) for places in lists]
    postings = distinct.select(F.col("fingerprint").alias("f"), F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(k) for k in keys])))
    postings = postings.toDF("f", "list", "bytes")
    equal = [F.col("f").bitwiseXOR(F.col("g")).bitwiseAND(b) == 0 for b in byte]
    last = F.element_at(F.array(*[F.lit(places[-1]) for places in lists]), F.col("list") + 1)
    up_to_last = sum((e & (last >= p)).cast("int") for p, e in enumerate(equal))
    # Spark estimates the postings as small as the fingerprints they are made from and would broadcast them.
    met = postings.hint("merge").join(postings.withColumnRenamed("f", "g"), ["list", "bytes"]).where((F.col("f") < F.col("g")) & (up_to_last == listed))
    return met.select("f", "g", sum(e.cast("int") for e in equal).alias("tally"))


def linked_fingerprints(distinct: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs ``f`` < ``g`` of the distinct ``fingerprint`` values that differ in 1 to ``bits`` bits, once each."""
    candidates = met_fingerprints(distinct, bits).where(F.col("tally") >= 8 - bits)
    return candidates.where(F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= bits).select("f", "g")


def near_copies(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. Texts without words are linked with each other. A row without a
    doc_id gets the component of its fingerprint, null if all are without.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    marked = scratch.cut(fingerprints(docs, words), "fingerprints")
    groups = scratch.cut(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "groups")
    linked = components(linked_fingerprints(groups, bits).toDF("a", "b"), scratch)
    smallest = linked.join(groups, linked["node"] == groups["fingerprint"]).groupBy("component").agg(F.min("first_id").alias("least_id"))
    reached = linked.join(smallest, "component").select(F.col("node").alias("fingerprint"), "least_id")
    named = groups.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")
    )
    return marked.join(scratch.cut(named, "named"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest doc_id.

    Rows that repeat a doc_id are compared like any others: those with different
    texts all stay, and of near copies the one with the smallest hash. Rows
    without a doc_id cannot be told apart and all stay.
    """
    scratch = Scratch(docs.sparkSession, "one-of-each")
    id_, of_, hash_ = free_names(docs, "first_id", "first_hash", "text_hash")
    marked = scratch.cut(fingerprints(docs.where("doc_id is not null"), words), "fingerprints")
    groups = scratch.cut(marked.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "text_hash")).alias("first")), "groups")
    linked = components(linked_fingerprints(groups, bits).toDF("a", "b"), scratch)
    reached = groups.join(linked, groups["fingerprint"] == linked["node"], "left").groupBy(F.coalesce("component", "fingerprint"))
    first = reached.agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias(id_), F.col("first.text_hash").alias(of_))
    rows = docs.withColumn(hash_, _text_hash())
    kept = rows.join(first, (rows["doc_id"] == first[id_]) & (rows[hash_] == first[of_]), "left_semi")
    return kept.dropDuplicates(["doc_id", hash_]).drop(hash_).unionByName(docs.where("doc_id is null"))
