"""The trie of conversations against one built from all prefixes in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from tickspark.llm.conversation_trie import build_trie, digest_of_ids
from tickspark.llm.tables import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path_id string"


def made_up_turns():
    """Conversations of few different turns, one of them copied very often, with odd rows."""
    draw = random.Random(3)
    texts = ["Hello", "How are you?", "Fine", "", None, "四 🙂", "x" * 50_000]
    rows = [(c, t, draw.choice("ua"), draw.choice(texts)) for c in range(300) for t in range(draw.randrange(1, 6))]
    rows += [(c, t, "u", f"Copied {t}") for c in range(1_000, 2_500) for t in range(3)]
    rows += [(5_000, None, None, None), (5_000, 1, "u", "same"), (5_000, 1, "u", "same"), (-4, 1, "u", "Copied 0"), (None, 1, "u", "x")]
    rows += [(6_000, t, "u", str(t)) for t in range(400)]
    return [(*r, 9, "other") for r in rows]


def brute_force(rows, without_turns):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()} | {c: () for c in without_turns}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved, nodes = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest() if ends[path] else None
        nodes[min(members[path]), len(path)] = (
            min(members[path[:-1]]) if path else None, len(members[path]), children[path], leaves[path], saved[path], digest)
    return nodes


@pytest.mark.parametrize("shards", ["2", "40"])
def test_every_node(spark, shards):
    rows, silent = made_up_turns(), [7_000, 7_001]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        nodes, ends = build_trie(spark.createDataFrame(rows, SCHEMA), Scratch(spark, "trie"),
                                 spark.createDataFrame([(c,) for c in silent], "conv_id long"))
        found = nodes.join(digest_of_ids(ends, block=100), "path_id", "left").drop("path_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = brute_force(rows, silent)
    assert len(found) == len(want)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == want


def test_an_empty_table(spark):
    nodes, ends = build_trie(spark.createDataFrame([], SCHEMA), Scratch(spark, "trie"))
    assert nodes.count() == ends.count() == digest_of_ids(ends).count() == 0
