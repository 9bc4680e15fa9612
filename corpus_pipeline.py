"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, written as Parquet
and read again, and its decisions hold for all later ones. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm import lines, near_copies, packing, quality, queries, surrogates
from tickspark.llm.tables import Scratch, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts."""
    return quality.keep_good(docs, quality.train(queries.labelled_texts(docs, read_table(spark, sf_dir, "labels"))))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share."""
    kept = lines.drop_repeated_lines(docs, least_length=40, least_docs=5)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return near_copies.keep_one_of_each(docs, words=3, bits=2)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data.

    They depend on the environment variable SURROGATE_KEY; set it to a secret of
    your own, and to the same one for corpora that are used together.
    """
    changed = surrogates.replace_personal_data(docs, key=os.environ.get("SURROGATE_KEY", "corpus"))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 1,024 tokens; see ``packing.pack``.

    The tokenizer file is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("PII", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.cut(stage(spark, docs, sf_dir), f"stage-{number}")
        if number > 1:
            scratch.drop(f"stage-{number - 1}")
    return docs
