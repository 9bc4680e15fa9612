"""A ledger of the landed polls that each collection run took.

A run's entry is written before its ticks are, and marked as finished once all
tables of the run are up to date. So a run that stopped is known by its entry,
with the very polls it took, and can be completed; no later run takes those
polls again.

The ledger is Parquet, partitioned by the day of a run's cut-off: each run
rewrites the current day, and the number of files grows with days, not with
runs. One row without a poll stands for the run itself, so runs that found
nothing are remembered too.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators.joins import semi_join_keys
from tickspark.plans.replacement import by_range, finish_replacements, is_filled, replace_partitions
from tickspark.session import staged

ENTRY = "day date, poll_id bigint, run_id bigint, cutoff timestamp_ntz, finished boolean"
LAYOUT = by_range(["day", "poll_id"])


@dataclass(frozen=True)
class Run:
    """A collection run: its id, the landing time up to which it took polls, and whether it ended."""

    run_id: int
    cutoff: datetime
    finished: bool


class PollLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _entries(self) -> DataFrame:
        if not is_filled(self.spark, self.path):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(self.path)

    def recover(self) -> None:
        """Complete an entry whose writing was stopped."""
        finish_replacements(self.spark, self.path, ["day"], LAYOUT)

    def last_run(self) -> Run | None:
        runs = self._entries().where(F.col("poll_id").isNull())
        found = runs.agg(F.max(F.struct("run_id", "cutoff", "finished")).alias("r")).first()["r"]
        return None if found is None else Run(found["run_id"], found["cutoff"], found["finished"])

    def polls_of(self, run: Run) -> DataFrame:
        """``poll_id`` of every poll that the run took."""
        mine = (F.col("day") == F.lit(run.cutoff.date())) & (F.col("run_id") == run.run_id)
        return self._entries().where(mine & F.col("poll_id").isNotNull()).select("poll_id")

    def take(self, landed: DataFrame, run: Run) -> None:
        """Enter the polls of ``landed`` (poll_id) that no run has taken yet.

        Only entries within the range of the landed ids are read: ids grow with
        time, and files are sorted by them.
        """
        with staged(landed.select("poll_id").where(F.col("poll_id").isNotNull()).distinct(), "landed-polls") as ids:
            lo, hi = ids.agg(F.min("poll_id"), F.max("poll_id")).first()
            near = self._entries().where(F.col("poll_id").between(lo, hi)).select("poll_id") if lo is not None else None
            new = ids if near is None else ids.join(semi_join_keys(near, ids, ["poll_id"]), "poll_id", "left_anti")
            mark = self.spark.createDataFrame([(None,)], "poll_id bigint")
            self._write(run, new.unionByName(mark))

    def finish(self, run: Run) -> None:
        """Mark the run as finished."""
        mark = self.spark.createDataFrame([(None,)], "poll_id bigint")
        self._write(Run(run.run_id, run.cutoff, True), self.polls_of(run).unionByName(mark))

    def _write(self, run: Run, polls: DataFrame) -> None:
        """Put a run's entry in place of what its day holds of the run."""
        day = F.lit(run.cutoff.date())
        entry = polls.select(
            day.alias("day"), "poll_id", F.lit(run.run_id).cast("bigint").alias("run_id"),
            F.lit(run.cutoff).cast("timestamp_ntz").alias("cutoff"), F.lit(run.finished).alias("finished"),
        )
        others = self._entries().where((F.col("day") == day) & (F.col("run_id") != run.run_id))
        replace_partitions(self.spark, self.path, others.unionByName(entry), ["day"], LAYOUT)
