"""Shared lines against a plain count, and runs that outlive a call."""

import random
from collections import defaultdict

from tickspark.llm.lines import LineRuns, drop_repeated_lines


def plain(texts: dict[int, str], least_length: int, least_docs: int) -> dict[int, str]:
    """What is left of each text, by counting all lines in one dictionary."""
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= least_length and len(holders[key(line)]) >= least_docs and i < max(holders[key(line)])
    return {i: "\n".join(line for line in text.split("\n") if not gone(i, line)) for i, text in texts.items()}


def corpus(size: int) -> dict[int, str]:
    rng = random.Random(4)
    pool = [f"line {n} " + "xyz " * rng.randrange(4) for n in range(30)] + ["", "  ", "short"]
    return {i: "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) for _ in range(rng.randrange(12))) for i in range(size)}


def test_same_as_a_plain_count(spark):
    texts = corpus(90)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for batches, fan_in in ((1, 2), (5, 2), (4, 4)):
        kept = drop_repeated_lines(docs, least_length=10, least_docs=4, batches=batches, fan_in=fan_in)
        assert {r["doc_id"]: r["text"] for r in kept.collect()} == plain(texts, 10, 4)


def test_later_documents_meet_the_runs_of_earlier_ones(spark, workdir):
    texts = corpus(90)
    whole = plain(texts, 10, 4)
    for start in (0, 30, 60):
        part = [(i, texts[i]) for i in range(start, start + 30)]
        docs = spark.createDataFrame(part, "doc_id long, text string")
        kept = drop_repeated_lines(docs, least_length=10, least_docs=4, batches=1, fan_in=2, runs_folder=f"{workdir}/runs")
        found = {r["doc_id"]: r["text"] for r in kept.collect()}
        so_far = plain({i: t for i, t in texts.items() if i < start + 30}, 10, 4)
        assert found == {i: so_far[i] for i, _ in part}
    assert found == {i: whole[i] for i in range(60, 90)}


def test_runs_are_compacted_and_hold_each_line_once(spark, workdir):
    folder = f"{workdir}/runs"
    for batch in range(5):
        runs = LineRuns(spark, folder, fan_in=2)  # opened anew each time
        runs.add(spark.createDataFrame([(batch, b"every"), (batch, b"%d" % batch)], "doc_id long, line binary"))
    assert [run[:2] for run in LineRuns(spark, folder, fan_in=2).runs] == [(0, 3), (4, 4)]
    found = {bytes(r["line"]): (r["n_docs"], r["last_doc"]) for r in LineRuns(spark, folder).lines().collect()}
    assert found == {b"every": (5, 4)} | {b"%d" % b: (1, b) for b in range(5)}
