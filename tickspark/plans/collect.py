"""The scheduled cycle: collect what has landed, then refresh the hourly prices.

Three kept tables belong together: the ticks, the hourly prices, and the ledger
of polls taken. A run enters its polls in the ledger, appends their ticks,
refreshes the hourly table under its run id and marks itself as finished. Each
step can be repeated, so a run that stopped anywhere is completed from its
ledger entry before the next one begins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.operators.joins import semi_join_keys
from tickspark.operators.resample import prepare_ticks
from tickspark.plans.ingest import ingest_ticks, read_tick_table, start_tick_table
from tickspark.plans.ledger import PollLedger, Run
from tickspark.plans.refresh import HourlyStore, next_run_id, refresh_hourly
from tickspark.sources.landed import poll_ticks


class CollectedPrices:
    """Ticks, hourly prices and the poll ledger below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.ticks = f"{folder}/ticks"
        self.hourly = HourlyStore(spark, f"{folder}/hourly")
        self.ledger = PollLedger(spark, f"{folder}/polls-taken")

    def start_from(self, raw_ticks: DataFrame, hourly_prices: DataFrame) -> None:
        """Fill the tables that do not exist yet."""
        start_tick_table(self.spark, self.ticks, raw_ticks)
        self.hourly.start_from(hourly_prices)

    def run(self, landings: DataFrame, polls: DataFrame, cutoff: datetime) -> None:
        """Take the polls landed up to ``cutoff`` that no run took, and refresh all series.

        ``landings`` (poll_id, landed_at) says when each record of ``polls``
        landed. A run that was stopped is completed first. Nothing happens if a
        finished run reached ``cutoff`` already.
        """
        self.hourly.recover()
        self.ledger.recover()
        last = self.ledger.last_run()
        if last and not last.finished:
            self._complete(last, polls)
        if last and last.cutoff >= cutoff:
            return
        landed = landings.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp_ntz"))
        if last:  # all earlier landings were taken, so only newer ones are read
            landed = landed.where(F.col("landed_at") > F.lit(last.cutoff).cast("timestamp_ntz"))
        run = Run(max(next_run_id(self.hourly.read()), last.run_id + 1 if last else 1), cutoff, False)
        self.ledger.take(landed, run)
        self._complete(run, polls)

    def _complete(self, run: Run, polls: DataFrame) -> None:
        """Append the run's ticks that are not stored yet, refresh, and mark the run as finished."""
        taken = self.ledger.polls_of(run)
        lo, hi = taken.agg(F.min("poll_id"), F.max("poll_id")).first()
        if lo is not None:  # the range prunes the scan of landed records
            near = poll_ticks(polls.where(F.col("poll_id").between(lo, hi)))
            ingest_ticks(self.spark, semi_join_keys(near, taken, ["poll_id"]), self.ticks)
        refresh_hourly(self.hourly, prepare_ticks(read_tick_table(self.spark, self.ticks)), run.run_id)
        self.ledger.finish(run)
