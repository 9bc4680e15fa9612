"""Document fingerprints (SimHash) and the search for similar ones.

The terms of a text are its pairs of neighbouring words. Each occurrence of a
term votes with its 64-bit hash, one vote for every set bit and one against
every other, so a term weighs as much as it is frequent. The fingerprint has a
bit where most votes are for it. Texts without words have the fingerprint zero,
texts of one word vote with that word.

``within`` finds all fingerprints within a Hamming radius. It cuts the 64 bits
into twice as many blocks as the radius has bits and keeps one table for each
choice of half the blocks, keyed by their bits. Two fingerprints within the
radius agree on the blocks of at least one choice, so they meet in its table.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.tables import Scratch

BITS = 64
#: Two 32-bit counters fit in one sum: the low half counts one bit, the high half another.
_COUNTERS = (1 << 32) | 1


def _terms(text: Column) -> Column:
    """Hashes of neighbouring words; a single word alone; null for a text without words."""
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), r"[ \t\n\x0b\f\r]+")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    hashes = F.when(F.size(words) > 1, F.slice(pairs, 1, F.size(words) - 1)).otherwise(F.transform(words, lambda w: F.xxhash64(w)))
    return F.when(F.length(F.btrim(text, F.lit(" \t\n\x0b\f\r"))) > 0, hashes)


def fingerprint(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (long) for each distinct value of the keys.

    ``rows`` has the keys and a ``text`` column; rows with equal keys must have
    equal texts.
    """
    terms = rows.select(*keys, F.explode_outer(_terms(F.coalesce(text, F.lit("")))).alias("_term"))
    half = BITS // 2
    votes = terms.groupBy(*keys).agg(
        F.count("_term").alias("_n"),
        *[
            F.sum(F.shiftrightunsigned(F.coalesce("_term", F.lit(0)), i).bitwiseAND(F.lit(_COUNTERS))).alias(f"_v{i}")
            for i in range(half)
        ],
    )
    low = [F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(half)]
    high = [F.shiftrightunsigned(f"_v{i}", half) for i in range(half)]
    value = F.lit(0).cast("long")
    for i, votes_for in enumerate(low + high):
        value = value.bitwiseOR(F.when(2 * votes_for > F.col("_n"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0)))
    return votes.select(*keys, value.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits that two fingerprints have in common, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``f``, ``g`` of different ``fingerprint`` values at most ``radius`` bits apart, f < g, once each."""
    blocks = 2 * radius
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    chosen = [sum(masks[i] for i in c) for c in combinations(range(blocks), radius)]
    signed = [m - 2**64 if m >= 2**63 else m for m in chosen]
    tables = distinct.select(
        F.col("fingerprint").alias("f"), F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
    ).toDF("f", "table", "bits")
    met = tables.join(tables.withColumnRenamed("f", "g"), ["table", "bits"]).where("f < g")
    return met.where(F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= radius).select("f", "g").distinct()


def _followed(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Each row of ``rows`` (id, hash, n_chars) with ``next_id`` and ``next_hash``.

    The order is by descending id, then hash, nulls last; the first row follows
    the last. Only these narrow rows are sorted, over many tasks; what crosses
    from one sorted part to the next is one row for each part.
    """
    order = [F.desc_nulls_last("id"), F.col("hash")]
    placed = scratch.cut(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "order"
    )
    parts = placed.groupBy(F.shiftright("row", 33).alias("part")).agg(F.min("row").alias("first"), F.max("row").alias("last"))
    turn = Window.orderBy("part")  # one row for each sorted part
    every = Window.partitionBy()
    jumps = parts.select(
        F.col("last").alias("row"), F.coalesce(F.lead("first").over(turn), F.min("first").over(every)).alias("jump")
    )
    after = placed.select(F.col("row").alias("next_row"), F.col("id").alias("next_id"), F.col("hash").alias("next_hash"))
    moved = placed.join(F.broadcast(jumps), "row", "left").withColumn("next_row", F.coalesce("jump", F.col("row") + 1))
    return scratch.cut(moved.join(after, "next_row").select("id", "hash", "n_chars", "next_id", "next_hash"), "followed")


def edited_likeness(docs: DataFrame, radius: int = 3) -> DataFrame:
    """How well fingerprints tell an edited copy of a document from another document.

    The edited text of a document has its last third (rounded down) replaced by
    the start of the next document's text, as many code points or all it has.
    The next document is the one with the next smaller doc_id; the largest
    follows the smallest. Documents with equal ids follow each other by a hash
    of their texts; rows that are equal in both count as one. A null text counts
    as empty.

    Returns for every row of ``docs``: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (long),
    ``near_edited``, ``near_next`` and ``n_near``, the number of other
    fingerprints in ``docs`` within ``radius`` bits.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    rows = texts.groupBy("id", "hash").agg(F.max(F.length("text")).cast("long").alias("n_chars"), F.count("*").alias("copies"))
    rows = scratch.cut(rows, "rows")
    followed = _followed(rows.drop("copies"), scratch)

    same = lambda a, b, x="id", y="hash": a["id"].eqNullSafe(b[x]) & (a["hash"] == b[y])
    asked = followed.select("next_id", "next_hash", F.floor(F.col("n_chars") / 3).alias("third"), F.col("id").alias("to_id"), F.col("hash").alias("to_hash"))
    starts = texts.join(asked, same(texts, asked, "next_id", "next_hash")).select(
        "to_id", "to_hash", "third", F.expr("left(text, third)").alias("start")
    )
    starts = starts.groupBy("to_id", "to_hash").agg(F.max("third").alias("third"), F.max("start").alias("start"))
    edited = texts.join(starts, same(texts, starts, "to_id", "to_hash")).select(
        "id", "hash", "text", F.concat(F.expr("left(text, length(text) - third)"), F.col("start")).alias("edited")
    )
    version = lambda is_edited, column: F.struct(F.lit(is_edited).alias("is_edited"), F.col(column).alias("text"))
    both = edited.select(
        "id", "hash", F.sha2("edited", 256).alias("sha"), F.explode(F.array(version(False, "text"), version(True, "edited"))).alias("of")
    ).select("id", "hash", "sha", "of.is_edited", "of.text")
    marks = scratch.cut(fingerprint(both, ["id", "hash", "sha", "is_edited"], "text"), "marks")
    own, other = marks.where("not is_edited"), marks.where("is_edited")

    distinct = own.select("fingerprint").distinct()
    pairs = within(distinct, radius)
    near = pairs.select(F.explode(F.array("f", "g")).alias("near_to")).groupBy("near_to").agg(F.count("*").alias("n_near"))
    changed = other.select(F.col("id").alias("e_id"), F.col("hash").alias("e_hash"), F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("id").alias("n_id"), F.col("hash").alias("n_hash"), F.col("fingerprint").alias("next_fingerprint"))
    found = own.join(changed, same(own, changed, "e_id", "e_hash"))
    links = followed.select(F.col("id").alias("l_id"), F.col("hash").alias("l_hash"), "next_id", "next_hash", "n_chars")
    found = found.join(links, same(found, links, "l_id", "l_hash"))
    found = found.join(following, found["next_id"].eqNullSafe(following["n_id"]) & (found["next_hash"] == following["n_hash"]))
    found = found.join(near, found["fingerprint"] == near["near_to"], "left")
    copies = rows.select(F.col("id").alias("c_id"), F.col("hash").alias("c_hash"), "copies")
    found = found.join(copies, same(found, copies, "c_id", "c_hash"))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias("doc_id"), "n_chars", F.col("sha").alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )
