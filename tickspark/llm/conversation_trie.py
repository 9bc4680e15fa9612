"""A trie of conversations: which ones begin with the same turns, and what sharing them saves.

A node is a sequence of turns (role and text) that at least one conversation
begins with; the root is the empty one. Training or serving can treat the shared
turns of a node's members once.

1. Each conversation becomes a path, the digests of its turns in order. Equal
   paths are merged before anything else, so copies of one conversation, however
   many, are one row.
2. Paths are range-partitioned. Every shard holds neighbouring paths and builds
   its own trie: turns get numbers within the shard, and the turns that may
   follow a node form a ternary search tree. Paths are inserted from the median
   outwards, which keeps these trees balanced. One pass over the nodes, children
   before parents, adds up members, leaves and savings.
3. Only nodes on a shard's first or last path can have members in other shards.
   They are few, and they come out of the shards in order: one pass with the open
   nodes on a stack merges them.

Rows without a conversation id are left out. A null role or text counts as
empty. Turns are ordered by ``turn`` (null first), then by role and text, so
repeated rows are turns of their own. An empty table has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.tables import Scratch

#: Different conversations in one shard.
PATHS_PER_SHARD = 50_000
#: Bytes of a turn's digest.
DIGEST = 16
#: Places on a shard's last path are numbered from here, those on its first path from 0.
LAST = 1 << 30

_NODE = (
    "conv_id long, depth long, parent_conv_id long, parent_shard int, parent_place int, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, path_id string"
)
_SHARD_ROW = f"{_NODE}, shard int, place int, digest binary, length long"
_MERGED_ROW = f"{_NODE}, shard int, place int"


class ShardTrie:
    """The trie of one shard's paths, which are sorted and all different."""

    def __init__(self, paths: list[bytes], lengths: list[list[int]]):
        turns = [p[i : i + DIGEST] for p in paths for i in range(0, len(p), DIGEST)]
        self.digests = sorted(set(turns))
        number = {digest: i for i, digest in enumerate(self.digests)}
        codes, ends = [number[t] for t in turns], np.cumsum([len(p) // DIGEST for p in paths]).tolist()
        self.paths = [codes[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        # Of each node: its turn and length, the node above it, and its place among the turns that may stand there.
        self.turn, self.length, self.above, self.depth = [-1], [0], [-1], [0]
        self.less, self.more, self.below = [-1], [-1], [-1]
        self.ends_at = [0] * len(paths)
        for i in self._medians_first(len(paths)):
            self.ends_at[i] = self._insert(self.paths[i], lengths[i])

    @staticmethod
    def _medians_first(n: int) -> Iterator[int]:
        halves = [(0, n)]
        for first, end in halves:  # grows while it is read
            if first < end:
                middle = (first + end) // 2
                yield middle
                halves += [(first, middle), (middle + 1, end)]

    def _add(self, turn: int, length: int, above: int) -> int:
        for column, value in ((self.turn, turn), (self.length, length), (self.above, above), (self.depth, self.depth[above] + 1),
                              (self.less, -1), (self.more, -1), (self.below, -1)):
            column.append(value)
        return len(self.turn) - 1

    def _insert(self, path: list[int], lengths: list[int]) -> int:
        node = 0
        for turn, length in zip(path, lengths, strict=True):
            branch, origin = self.below, node
            at = branch[origin]
            while at >= 0 and self.turn[at] != turn:
                branch, origin = (self.less if turn < self.turn[at] else self.more), at
                at = branch[origin]
            if at < 0:
                at = branch[origin] = self._add(turn, length, node)
            node = at
        return node

    def walk(self, path: int) -> list[int]:
        """The nodes on the path of that number, the root first."""
        nodes, at = [], self.ends_at[path]
        while at >= 0:
            nodes.append(at)
            at = self.above[at]
        return nodes[::-1]


def _shard_rows(shard: int, paths: list[bytes], lengths, members: list[int], least: list[int], ids: list[str]) -> dict[str, list]:
    trie = ShardTrie(paths, lengths)
    n = len(trie.turn)
    count, first = [0] * n, [None] * n
    children, leaves, saved, path_id = [0] * n, [0] * n, [0] * n, [None] * n
    for at, k, conv, name in zip(trie.ends_at, members, least, ids, strict=True):
        count[at], first[at], path_id[at] = k, conv, name
    place = {node: i for i, node in enumerate(trie.walk(0))}
    for i, node in enumerate(trie.walk(-1)):
        place.setdefault(node, LAST + i)
    for node in range(n - 1, 0, -1):  # a node is made after the one above it
        up = trie.above[node]
        count[up] += count[node]
        first[up] = first[node] if first[up] is None else min(first[up], first[node])
        if node in place:
            continue
        leaves[node] += not children[node]
        saved[node] += (count[node] - 1) * trie.length[node]
        children[up] += 1
        leaves[up] += leaves[node]
        saved[up] += saved[node]
    edge = [place.get(up) if up >= 0 else None for up in trie.above]
    return {
        "conv_id": first, "depth": trie.depth,
        "parent_conv_id": [first[up] if up >= 0 and e is None else None for up, e in zip(trie.above, edge, strict=True)],
        "parent_shard": [None if e is None else shard for e in edge], "parent_place": edge,
        "n_convs": count, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "path_id": path_id,
        "shard": [shard] * n, "place": [place.get(i) for i in range(n)],
        "digest": [trie.digests[trie.turn[i]] if i in place and i else None for i in range(n)], "length": trie.length,
    }


def _batch(rows: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) for f in schema], schema=schema)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard: sorted paths to the nodes of its trie."""
    columns = [[] for _ in range(5)]
    for batch in batches:
        for column, values in zip(columns, batch.columns, strict=True):
            column += values.to_pylist()
    if columns[0]:
        rows = _batch(_shard_rows(TaskContext.get().partitionId(), *columns), _arrow(_SHARD_ROW))
        yield from (rows.slice(i, 10_000) for i in range(0, len(rows), 10_000))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes on the edges of shards, in order, to whole nodes.

    For each place a node had in a shard there is also a row that names the node,
    so that its children can find it.
    """
    schema = _arrow(_MERGED_ROW)
    open_nodes, out = [], []

    def close(depth: int) -> None:
        while len(open_nodes) > depth:
            node = open_nodes.pop()
            node["n_leaves"] += not node["n_children"]
            node["saved_tokens"] += (node["n_convs"] - 1) * node["length"]
            if open_nodes:
                up = open_nodes[-1]
                up["n_children"] += 1
                up["n_leaves"] += node["n_leaves"]
                up["saved_tokens"] += node["saved_tokens"]
            out.append({k: node.get(k) for k in schema.names} | {"shard": None, "place": None})
            out.extend({"conv_id": node["conv_id"], "shard": s, "place": p} for s, p in node["places"])

    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if depth < len(open_nodes) and open_nodes[depth]["digest"] == row["digest"]:
                node = open_nodes[depth]
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node["path_id"] = node["path_id"] or row["path_id"]
            else:
                close(depth)
                node = row | {"places": []}
                open_nodes.append(node)
            node["places"].append((row["shard"], row["place"]))
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out = []
    close(0)
    yield pa.RecordBatch.from_pylist(out, schema=schema)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in columns.split(", "))])


def paths_of(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (digests of its turns) and ``lengths`` (code points of their texts).

    ``conversations`` (conv_id) adds those that have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"), role.alias("role"),
                    F.xxhash64(text).alias("order"), digest.alias("digest"), F.length(text).alias("length"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        none = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(none, allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                         F.col("turns.length").cast("array<long>").alias("lengths"))


def build_trie(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes, and where each conversation ends.

    Nodes: ``conv_id`` (smallest member) and ``depth`` name a node;
    ``parent_conv_id`` its parent (null for the root); ``n_convs`` members,
    ``n_children`` children, ``n_leaves`` childless nodes from here on;
    ``saved_tokens``: code points of the last turn's text for each member but one,
    summed from here on; ``path_id``: null unless conversations end here.
    Ends: ``conv_id`` and the ``path_id`` of the node where it ends.
    """
    named = scratch.cut(paths_of(turns, conversations).withColumn("path_id", F.sha2("path", 256)), "paths")
    distinct = scratch.cut(
        named.groupBy("path", "lengths", "path_id").agg(F.count("*").alias("members"), F.min("conv_id").alias("least")), "distinct-paths"
    )
    wide = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = distinct.repartitionByRange(max(wide, distinct.count() // PATHS_PER_SHARD + 1), "path").sortWithinPartitions("path")
    built = scratch.cut(shards.select("path", "lengths", "members", "least", "path_id").mapInArrow(_build, _SHARD_ROW), "shards")
    edges = built.where("place is not null").repartition(1).sortWithinPartitions("shard", "place")
    merged = scratch.cut(edges.mapInArrow(_merge, _MERGED_ROW), "edges")
    names = merged.where("place is not null").select(
        F.col("shard").alias("parent_shard"), F.col("place").alias("parent_place"), F.col("conv_id").alias("found"))
    nodes = built.where("place is null").drop("shard", "place", "digest", "length").unionByName(
        merged.where("place is null").drop("shard", "place"))
    whole = nodes.join(names, ["parent_shard", "parent_place"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", "path_id")
    return whole, named.select("conv_id", "path_id")


def digest_of_ids(ends: DataFrame, block: int = 4096) -> DataFrame:
    """``path_id`` and ``ids_sha256``: digest of its conversation ids, ascending, with commas between.

    Ids are joined in blocks first, so that even a path of very many
    conversations is hashed from few rows, and never held as a whole.
    """
    parts = ends.groupBy("path_id", F.floor(F.col("conv_id") / block).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        path, state = None, None
        for batch in batches:
            found = []
            for name, ids in zip(batch.column("path_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if name == path:
                    state.update(b"," + ids.encode())
                    continue
                if path is not None:
                    found.append((path, state.hexdigest()))
                path, state = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"path_id": [f[0] for f in found], "ids_sha256": [f[1] for f in found]}, schema=_DIGESTS)
        if path is not None:
            yield pa.RecordBatch.from_pydict({"path_id": [path], "ids_sha256": [state.hexdigest()]}, schema=_DIGESTS)

    ordered = parts.repartition("path_id").sortWithinPartitions("path_id", "block")
    return ordered.select("path_id", "ids").mapInArrow(digest, "path_id string, ids_sha256 string")


_DIGESTS = pa.schema([("path_id", pa.string()), ("ids_sha256", pa.string())])
