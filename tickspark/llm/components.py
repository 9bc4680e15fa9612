"""Connected components of a link table, with Spark joins only.

Two contractions alternate until nothing changes: every node first hands its
larger neighbours to its smallest one, then its smaller neighbours. Links turn
into stars around the smallest node of each component within a few rounds,
whatever the shape of the component. Nothing is gathered in one task: minima
are pre-aggregated, and the joins can be split at hot nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.tables import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node.

    ``links`` has the columns ``a`` and ``b`` (long, not null), in any direction
    and number; links of a node to itself say nothing. Nodes without a link to
    another are not in the result.
    """
    state = scratch.cut(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0"
    )
    seen, turn = None, 0
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen, turn = mark, turn + 1
        state = scratch.cut(_small_star(_large_star(state)), f"links-{turn}")
        scratch.drop(f"links-{turn - 1}")
