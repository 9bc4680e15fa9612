"""Shards of near-equal size by histogram sort.

Rows are ordered by a hash of their text, then by a hash of their id. Instead of
sorting first and measuring later, the boundaries between shards are found by
counting: each round counts the exact bytes below 64 evenly spaced probes inside
every range that still holds a boundary, and goes on inside the part where the
boundary falls. Ranges shrink 64-fold, so a few rounds over narrow rows settle
all boundaries, and the driver sees a few thousand sums at most. Only then do
rows move, once.

Equal texts have equal keys and stay in one shard. Only where a group of them is
so large that no boundary beside it would do is it divided, by the ids.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.tables import Scratch

#: Keys are non-negative and have so many bits; a round settles ``STEP`` of them.
KEY_BITS, STEP = 60, 6
#: Rows of a shard are numbered in so many parts.
PARTS = 64


def _key(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def _boundaries(rows: DataFrame, key: str, targets: list[float], close: float) -> dict[float, tuple[int, float, float]]:
    """For each target, the key where the bytes below come closest to it.

    Returns target: (key, bytes below the key, bytes of the key itself). The
    search for a target ends when the bytes below a probe are within ``close``
    of it, or when a single key is left.
    """
    found = {}
    open_ranges = {t: (0, 0.0) for t in targets}  # leading bits of the range, and bytes below it
    for shift in range(KEY_BITS - STEP, -1, -STEP):
        if not open_ranges:
            break
        prefixes = sorted({p for p, _ in open_ranges.values()})
        inside = rows if shift == KEY_BITS - STEP else rows.where(F.shiftright(key, shift + STEP).isin(prefixes))
        counted = inside.groupBy(F.shiftright(key, shift).alias("part")).agg(F.sum("size").alias("bytes")).collect()
        parts: dict[int, list[tuple[int, int]]] = {}
        for part, size in sorted(counted):
            parts.setdefault(part >> STEP, []).append((part, size))
        for target, (prefix, below) in list(open_ranges.items()):
            for part, size in parts[prefix]:
                if below + size >= target or part == parts[prefix][-1][0]:
                    break
                below += size
            open_ranges[target] = (part, below)
            if target - below <= close:
                found[target] = (part << shift, below, 0.0)
            elif abs(below + size - target) <= close:
                found[target] = (part + 1 << shift, below + size, 0.0)
            elif shift == 0:
                found[target] = (part, below, float(size))
            if target in found:
                del open_ranges[target]
    return found


def splitters(rows: DataFrame, shards: int, close: float = 0.005, slack: float = 0.05) -> list[tuple[int, int]]:
    """Boundaries between ``shards`` ranges of (``text_key``, ``row_key``) with near-equal sums of ``size``.

    ``close`` and ``slack`` are shares of a shard's size: probing ends within
    ``close`` of the wanted size, and a group of equal texts is divided only if
    both boundaries beside it are further off than ``slack``.
    """
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return []
    each = total / shards
    out, divided = [], {}
    for target, (key, below, size) in _boundaries(rows, "text_key", [each * i for i in range(1, shards)], close * each).items():
        if min(target - below, below + size - target) <= slack * each:
            out.append((key if target - below <= below + size - target else key + 1, 0))
        else:
            divided.setdefault(key, []).append(target - below)
    for key, targets in divided.items():  # fewer than there are shards
        group = rows.where(F.col("text_key") == key)
        for target, (row_key, below, size) in _boundaries(group, "row_key", targets, close * each).items():
            out.append((key, row_key if target - below <= below + size - target else row_key + 1))
    return sorted(out)


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to shards - 1) and ``slot``, its place in the shard.

    ``size`` is the number of UTF-8 bytes of ``text`` (null: none) plus
    ``overhead``. Slots count up from 0 without gaps. Every row gets a place,
    repeated rows one each; a null doc_id is an id like any other. Columns of
    ``docs`` with the new names are replaced, one named ``text_key`` is left out. Pass only the columns that are to
    move with the rows, beside ``doc_id`` and one of ``text`` or, where the text
    stays behind, ``text_key`` and ``size`` from ``keyed``.
    """
    rows = docs if {"text_key", "size"} <= set(docs.columns) else keyed(docs, overhead)
    scratch = Scratch(docs.sparkSession, "shards")
    made = {"size", "text_key", "shard", "slot"}
    own = [c for c in docs.columns if c.lower() not in made]
    rows = scratch.cut(  # in a struct, columns of any name can come along
        rows.select(F.struct(*own).alias("own"), "size", "text_key", _key(F.col("doc_id")).alias("row_key")), "rows"
    )
    text_key, row_key = F.col("text_key"), F.col("row_key")
    shard = F.lit(0)
    for key, row in splitters(rows, shards):
        shard = shard + F.when((text_key > key) | ((text_key == key) & (row_key >= row)), 1).otherwise(0)
    placed = rows.withColumn("shard", shard.cast("int")).withColumn("part", F.pmod(F.hash("own.doc_id", "row_key"), F.lit(PARTS)))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # at most PARTS rows for each shard
    numbered = placed.withColumn("row", F.row_number().over(Window.partitionBy("shard", "part").orderBy("text_key", "row_key")))
    joined = numbered.join(F.broadcast(starts), ["shard", "part"])
    slot = (F.col("start") + F.col("row") - 1).cast("long")
    return joined.select(*[F.col("own")[c].alias(c) for c in own], "size", "shard", slot.alias("slot"))


def keyed(docs: DataFrame, overhead: int = 0) -> DataFrame:
    """``docs`` with ``size`` and ``text_key``, which equal texts share."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"size": F.octet_length(text).cast("long") + overhead, "text_key": _key(text)})
