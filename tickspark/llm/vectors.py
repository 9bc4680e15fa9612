"""Near-duplicate vectors through a permutation index.

Each vector is described by the reference points (pivots) nearest to it, in
order. Similar vectors see the same pivots in a similar order, so vectors are
kept in lists that stand for two pivots each: a vector is in the lists of those
pairs of its pivots that come early in its order. Within a list, the pivots that
two vectors share are counted; only pairs with ``shared`` of them are compared,
by their cosine in double precision.

Equal vectors are merged before all that and carry their number. Pivots are a
sample of the different vectors, as many as the square root of their number, and
lists stand for pairs of them, so there are more lists in a larger table rather
than ever longer ones. More pivots tell more vectors apart, so a vector is then
in more lists. The work grows with the power 1.5 of the table.

A list longer than ``CELL`` is cut into cells, and every two cells meet in a task
of their own, so a large group of similar vectors is spread over many tasks. Short
lists share a task. Tasks return sums and one link for each vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.components import components
from tickspark.llm.tables import Scratch

#: Vectors in one cell of a list, and in the short lists that share a task.
CELL, TOGETHER = 1024, 8192
LEAST_PIVOTS = 64


def _unit(column: pa.Array, dimension: int) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    values = np.asarray(column.flatten(), np.float64).reshape(-1, dimension)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _spread(sample: np.ndarray, cosine: float) -> np.ndarray:
    """The sampled vectors without those similar to an earlier one."""
    kept, n = np.empty_like(sample), 0
    for row in sample:
        if not n or (kept[:n] @ row).max() < cosine:
            kept[n] = row
            n += 1
    return kept[:n]


def early_pairs(pivots: int) -> np.ndarray:
    """Places in a vector's order of pivots, two in a row, whose lists it is in.

    The product of the two places, counted from 1, is bounded; the bound grows
    slowly with the number of pivots.
    """
    bound = max(12, int(3 * log2(pivots)) - 10)
    places = min(bound, pivots)
    return np.array([(i, j) for i in range(places) for j in range(i + 1, places) if (i + 1) * (j + 1) <= bound] or [(0, 0)])


def _roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest position that links reach, for each of ``size`` positions."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many numbers each row of ``a`` shares with each row of ``b``; negative ones do not count."""
    known = np.intersect1d(a, b)
    known = known[known >= 0]
    if not len(known):
        return np.zeros((len(a), len(b)), np.float32)

    def marks(rows: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, rows), len(known) - 1)
        row, column = np.nonzero(known[at] == rows)
        marked = np.zeros((len(rows), len(known)), np.float32)
        marked[row, at[row, column]] = 1
        return marked

    return marks(a) @ marks(b).T


def candidates(nearest: np.ndarray, lists: np.ndarray, left: np.ndarray, right: np.ndarray, of: int, shared: int) -> np.ndarray:
    """Which rows of ``left`` and ``right`` to compare in list ``of``: those that share
    ``shared`` pivots and no earlier list, so that a pair is compared once."""
    enough = in_common(nearest[left], nearest[right]) >= shared
    earlier = np.where(lists < of, lists, -1)
    return enough & (in_common(earlier[left], earlier[right]) == 0)


def _links(whole: DataFrame, dimension: int, total: int, cosine: float, shared: int, scratch: Scratch) -> DataFrame:
    """``node``, ``links`` and ``reached`` for the linked ones of ``total`` different vectors of one length, once for each list they link in."""
    wanted = max(LEAST_PIVOTS, isqrt(total))
    sample = whole.select("embedding").orderBy(F.xxhash64("node"), "node").limit(wanted).toArrow()
    pivots = _spread(_unit(sample.column("embedding").combine_chunks(), dimension), cosine).astype(np.float32)
    pairs = early_pairs(len(pivots))
    near = int(pairs.max()) + 1
    shared = min(shared, near)
    known = whole.sparkSession.sparkContext.broadcast(pivots)  # the square root of the table

    def lists_of(nearest: np.ndarray) -> np.ndarray:
        one, two = nearest[:, pairs[:, 0]].astype(np.int64), nearest[:, pairs[:, 1]]
        return np.minimum(one, two) * len(known.value) + np.maximum(one, two)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distance = -(_unit(batch.column("embedding"), dimension).astype(np.float32) @ known.value.T)
                first = np.sort(np.argpartition(distance, near - 1, axis=1)[:, :near], axis=1)
                order = np.argsort(np.take_along_axis(distance, first, axis=1), axis=1, kind="stable")
                nearest = np.take_along_axis(first, order, axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(list(nearest), pa.list_(pa.int32())), pa.array(list(lists_of(nearest)), pa.list_(pa.int64()))],
                    ["node", "nearest", "lists"],
                )

    described = scratch.cut(
        whole.select("node", "embedding").mapInArrow(describe, "node long, nearest array<int>, lists array<long>"), f"described-{dimension}"
    )
    listed = described.select("node", F.explode("lists").alias("list"))
    cells = listed.groupBy("list").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"), F.count("*").alias("n")).where("n > 1").drop("n")
    cell = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    groups = max(1, total * len(pairs) // TOGETHER)
    met = (
        listed.join(cells, "list").withColumn("cell", cell)
        .join(described.select("node", "nearest"), "node").join(whole.select("node", "copies", "embedding"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .withColumn("task", F.when(F.col("cells") > 1, F.col("list")).otherwise(-1 - F.pmod(F.xxhash64("list"), F.lit(groups))))
        .select("task", F.least("cell", "other").alias("first"), F.greatest("cell", "other").alias("second"),
                "list", "cell", "node", "copies", "nearest", "embedding")
    )

    def verify(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("list").combine_chunks()
        first, second = key[1].as_py(), key[2].as_py()
        node, copies, cell, of = (group.column(c).to_numpy() for c in ("node", "copies", "cell", "list"))
        nearest = np.asarray(group.column("nearest").combine_chunks().flatten()).reshape(-1, near)
        lists = lists_of(nearest)
        units = _unit(group.column("embedding").combine_chunks(), dimension)
        a, b = [], []
        starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(of)], strict=True):
            left = start + np.flatnonzero(cell[start:end] == first)
            right = left if first == second else start + np.flatnonzero(cell[start:end] == second)
            wanted = candidates(nearest, lists, left, right, of[start], shared)
            if first == second:
                wanted = np.triu(wanted, 1)
            rows, columns = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
            if len(rows):
                alike = units[left[rows]] @ units[right[columns]].T >= cosine
                i, j = np.nonzero(alike & wanted[np.ix_(rows, columns)])
                a.append(left[rows[i]])
                b.append(right[columns[j]])
        a, b = (np.concatenate([*x, np.empty(0, np.int64)]).astype(np.int64) for x in (a, b))
        links = np.zeros(len(node), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "reached": node[_roots(a, b, len(node))][some]})

    return scratch.cut(met.groupBy("task", "first", "second").applyInArrow(verify, "node long, links long, reached long"), f"links-{dimension}")


def near_vectors(vectors: DataFrame, cosine: float = 0.9, shared: int = 3) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is at least ``cosine``, they meet in a
    list and share ``shared`` of their nearest pivots; equal vectors always are.
    ``component_id`` is the smallest vec_id that links reach, the vector's own
    included, and ``kept`` marks the vector with that id. Repeated rows are
    vectors of their own. Only vectors of equal length are compared. Null, empty
    and zero vectors, and those with a null or non-finite component, link with
    nothing. An empty table gives an empty result; further columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    # Two hashes with different seeds, 128 bits together, stand for the vector.
    rows = scratch.cut(vectors.select(
        F.col("vec_id").cast("long"), "embedding", F.when(usable, F.xxhash64("embedding")).alias("hash"),
        F.when(usable, F.xxhash64(F.lit(1), "embedding")).alias("hash_2"),
    ), "rows")
    different = rows.where("hash is not null").groupBy("hash", "hash_2").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    )
    different = scratch.cut(different.withColumn("node", F.monotonically_increasing_id()), "different")
    lengths = different.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect()
    found = [
        _links(different.where(F.size("embedding") == n), n, total, cosine, shared, scratch) for n, total in lengths if total > 1
    ] or [vectors.sparkSession.createDataFrame([], "node long, links long, reached long")]
    links = reduce(DataFrame.unionByName, found)
    groups = components(links.select(F.col("node").alias("a"), F.col("reached").alias("b")), scratch)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = different.drop("embedding").join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = scratch.cut(placed.join(smallest, "component").select(
        "hash", "hash_2", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    ), "named")
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(named, ["hash", "hash_2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
