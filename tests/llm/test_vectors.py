"""The vector index against all pairs, and components against a plain search."""

import random

import numpy as np

from tickspark.llm.components import components
from tickspark.llm.tables import Scratch
from tickspark.llm.vectors import candidates, early_pairs, near_vectors


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    first = rng.normal(size=(600, 32))
    near = np.repeat(first[:1], 1_300, axis=0) + rng.normal(size=(1_300, 32)) * 0.02  # one large group of copies
    other = first + rng.normal(size=first.shape) * rng.uniform(0, 0.6, (600, 1))
    every = np.vstack([first, near, other])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    odd = [(9_000, None), (9_001, [0.0] * 32), (9_002, [None] + [1.0] * 31), (9_003, [float("nan")] * 32), (9_004, [1.0, 2.0]), (9_005, [])]
    table = spark.createDataFrame([*enumerate(every.tolist()), *odd], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    links = np.array([found[i]["n_links"] for i in range(len(every))])
    assert len(found) == len(every) + len(odd)
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.95 * linked.sum()
    assert all(found[i]["component_id"] == 0 for i in range(600, 1_900))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i % 2)] + [0.0] * (i // 4)) for i in range(12)] + [(20, [1.0] * 9)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {i: (1, i - i % 4 + i % 2) for i in range(12)} | {20: (0, 20)}


def test_shared_pivots_choose_what_is_compared():
    nearest = np.array([[0, 1, 2, 3], [0, 1, 2, 9], [0, 1, 7, 8], [1, 2, 5, 6]])
    lists = np.array([[1, 2], [1, 2], [1, 7], [12, 15]])
    every = np.arange(4)
    found = candidates(nearest, lists, every, every, of=1, shared=3)
    assert found[0, 1] and not found[0, 2] and not found[1, 3]  # three, two and two pivots in common
    assert not candidates(nearest, lists, every, every, of=2, shared=3)[0, 1]  # compared in list 1 already


def test_lists_of_a_vector_grow_slower_than_pivots():
    assert [len(early_pairs(n)) for n in (1, 2, 64)] == [1, 1, 16]
    assert len(early_pairs(32_768)) < 100


def test_equal_vectors_count_as_links(spark):
    rows = [(i, [1.0, 0.0]) for i in range(5, 3_005)] + [(4_000, [1.0, 0.1]), (1, [0.0, 1.0])]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert found == {i: (3_000, 5) for i in [*range(5, 3_005), 4_000]} | {1: (0, 1)}


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).first()["component_id"] == 1


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()}
    reached = {n: n for link in links for n in link}
    for _ in range(len(reached)):
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
    alone = {n for n in reached if all(n not in link or link[0] == link[1] for link in links)}
    assert found == {n: c for n, c in reached.items() if n not in alone}
