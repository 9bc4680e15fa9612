"""Each corpus operator applied to the whole table it is meant for."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm import (
    encoding, fingerprints, lines, middles, near_copies, packing, quality, sharding, surrogates, token_counts, toxicity, vectors,
)
from tickspark.llm.tables import read_table


def _hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``key``, ``text`` and ``label`` (0 or 1) of the documents to learn quality from.

    Held-out documents are left out, as are those whose labels disagree.
    """
    known = labels.where(labels["quality"].isin(0, 1) & ~held_out(labels["doc_id"])).groupBy(F.col("doc_id").alias("key"))
    agreed = known.agg(F.min("quality").alias("label"), F.max("quality").alias("_most")).where("label = _most").drop("_most")
    return docs.select(F.col("doc_id").alias("key"), "text").join(agreed, "key")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``score`` from 0 to 1 and ``predicted`` label.

    Documents with ``held_out`` took no part in training.
    """
    docs = read_table(spark, root, "documents")
    scored = quality.score(docs, quality.train(labelled_texts(docs, read_table(spark, root, "labels"))))
    return scored.select("doc_id", held_out(scored["doc_id"]).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates for personal data, and how many it got."""
    docs = read_table(spark, root, "documents")
    return surrogates.replace_personal_data(docs, key="corpus").select("doc_id", "text", "n_replaced")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = near_copies.near_copies(read_table(spark, root, "documents"), words=3, bits=2)
    return found.select("doc_id", _hex("fingerprint").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    coded = encoding.encode(read_table(spark, root, "documents"), _file("byte_bpe_multi_50k.tiktoken"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the long lines that many documents share."""
    kept = lines.drop_repeated_lines(read_table(spark, root, "documents"), least_length=40, least_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1,024 tokens."""
    packed = packing.pack(read_table(spark, root, "documents"), _file("byte_bpe_50k.json"), capacity=1024)
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def fingerprint_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, next to that of an edited copy and of another document."""
    found = fingerprints.edited_likeness(read_table(spark, root, "documents"))
    return found.withColumns({c: _hex(c) for c in ("fingerprint", "edited_fingerprint")})


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all vectors whose cosine is 0.9 or more."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"), cosine=0.9)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, each row counted with 16 bytes more."""
    docs = sharding.keyed(read_table(spark, root, "documents"), overhead=16)
    narrow = docs.select("doc_id", "size", "text_key", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shard_by_bytes(narrow, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2,048 tokens."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), _file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut in three and put in another order, and the text got back from that, as digests."""
    cut = middles.rearrange(read_table(spark, root, "documents"))
    return cut.select(
        "doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(middles.restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def kept_from_toxicity(doc_id: Column) -> Column:
    """Whether a document is kept out of training on toxicity: a quarter of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``score`` from 0 to 1 and ``predicted`` label.

    Documents with ``held_out`` took no part in training, and neither did those
    whose labels disagree.
    """
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    known = labels.where(labels["toxic"].isin(0, 1) & ~kept_from_toxicity(labels["doc_id"]))
    agreed = known.groupBy(F.col("doc_id").alias("key")).agg(F.min("toxic").alias("label"), F.max("toxic").alias("_most"))
    texts = docs.select(F.col("doc_id").alias("key"), "text").join(agreed.where("label = _most").drop("_most"), "key")
    scored = toxicity.score(docs, toxicity.train(texts))
    return scored.select("doc_id", kept_from_toxicity(scored["doc_id"]).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
