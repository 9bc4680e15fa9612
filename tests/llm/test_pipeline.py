"""The corpus pipeline stage by stage, and every corpus query on tables without rows."""

import random

import corpus_pipeline
from tickspark.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
FOOTER = "All rights to this page stay with the people who wrote it."
WORDS = "river stone garden window letter morning bridge market winter music teacher silver forest island kitchen".split()


def written(spark, folder, documents, labels=(), embeddings=()):
    rows = [(i, text, "en", "made-up", len(text or "")) for i, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(embeddings), "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")


def test_each_stage_takes_effect(spark, workdir):
    rng = random.Random(8)
    prose = lambda: " ".join(rng.choice(WORDS) for _ in range(60)) + "."
    junk = lambda: " ".join("$$ click >>> " + str(rng.randrange(10**6)) for _ in range(20))
    texts = {i: prose() if i % 2 else junk() for i in range(160)}
    labels = [(i, i % 2, 0) for i in texts]
    texts |= {201: f"{prose()}\n{FOOTER}"}
    texts |= {i: f"{prose()}\n{FOOTER}" for i in range(203, 213, 2)}
    texts |= {221: prose()}
    texts |= {223: texts[221].upper(), 225: f"{prose()} write to anna.berg@mail.example now"}  # made-up address
    written(spark, workdir, texts.items(), labels)

    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, workdir).write.parquet(f"{workdir}/stage-{number}")
        docs = spark.read.parquet(f"{workdir}/stage-{number}")
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    good = {i for i in texts if i % 2}
    assert set(kept["quality classifier"]) == good
    assert [i for i, t in kept["line dedup"].items() if FOOTER in t] == [211]
    assert set(kept["SimHash near-dedup"]) == good - {223}
    assert "anna.berg" not in kept["PII"][225] and "@" in kept["PII"][225]
    assert all(kept["PII"][i] == texts[i] for i in range(1, 160, 2))

    pieces = corpus_pipeline.run(spark, workdir).collect()
    assert {p["doc_id"] for p in pieces} == good - {223}


def test_queries_on_empty_tables(spark, workdir):
    written(spark, workdir, [])
    columns = {
        queries.quality_scores: ["doc_id", "held_out", "score", "predicted"],
        queries.near_copy_groups: ["doc_id", "fingerprint", "component_id"],
        queries.encoded_documents: ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        queries.shared_lines: ["doc_id", "n_lines", "n_dropped", "kept_sha256"],
        queries.packed_sequences: ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        queries.near_duplicate_vectors: ["vec_id", "n_links", "component_id", "kept"],
        queries.token_counts_of_documents: ["doc_id", "n_bytes", "n_tokens", "over_limit"],
        queries.toxicity_scores: ["doc_id", "held_out", "score", "predicted"],
    }
    for query, names in columns.items():
        found = query(spark, workdir)
        assert set(names) <= set(found.columns) and found.count() == 0, query.__name__
