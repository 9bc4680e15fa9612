"""Operators over the stored hourly table (``hourly_prices``).

The stored table accumulates one row per hour and refresh run. The current
row of an hour is the one written by the newest run (greatest ``run_id``);
rows equal in ``(exchange, symbol, order_date, run_id)`` are exact copies.

Keep-last is an aggregate, ``max(struct(run_id, ...))`` per hour, rather than
a ranking window: the aggregate combines partially before the shuffle, so an
hour stored by many runs (or copied many times) is collapsed map-side instead
of being buffered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions import day_of
from tickspark.schemas import HOURLY_PRICE_COLUMNS
from tickspark.operators.joins import semi_join_keys
from tickspark.session import KEYS

STORED_VALUES = ["run_id", "rkn", *HOURLY_PRICE_COLUMNS]
STORED_COLUMNS = [*KEYS, "order_date", *HOURLY_PRICE_COLUMNS, "rkn", "run_id"]


def keep_last(rows: DataFrame) -> DataFrame:
    """One row per series and hour: the row of the greatest ``run_id``."""
    latest = rows.groupBy(*KEYS, "order_date").agg(
        F.max(F.struct(*STORED_VALUES)).alias("r")
    )
    return latest.select(
        *KEYS, "order_date", *[F.col(f"r.{c}").alias(c) for c in HOURLY_PRICE_COLUMNS],
        F.col("r.rkn").alias("rkn"), F.col("r.run_id").alias("run_id"),
    )


def latest_stored_hour(stored: DataFrame) -> DataFrame:
    """Per series, its newest stored hour with that hour's current row."""
    latest = stored.groupBy(*KEYS).agg(
        F.max(F.struct("order_date", *STORED_VALUES)).alias("r")
    )
    return latest.select(
        *KEYS, F.col("r.order_date").alias("order_date"),
        *[F.col(f"r.{c}").alias(c) for c in HOURLY_PRICE_COLUMNS],
        F.col("r.rkn").alias("rkn"), F.col("r.run_id").alias("run_id"),
    )


def daily_means(current: DataFrame) -> DataFrame:
    """Daily means per series from current hourly rows; stored zeros count as values."""
    return current.groupBy(*KEYS, day_of("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(c).alias(c) for c in HOURLY_PRICE_COLUMNS],
    )


def stored_duplicate_hours(stored: DataFrame) -> DataFrame:
    """How much of each series' stored table is superseded or copied.

    Computed in two aggregation levels (per hour, then per series) so that no
    distinct count is needed over the whole series at once.
    """
    per_row = stored.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_row.groupBy(*KEYS, "order_date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("run_id").alias("runs"),
    )
    per_run = stored.select(*KEYS, "run_id").distinct().groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("runs")
    )
    per_series = per_hour.groupBy(*KEYS).agg(
        F.sum("rows").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_hours"),
        F.sum(F.when(F.col("runs") >= 2, 1).otherwise(0)).cast("bigint").alias("multi_run_hours"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("copy_rows"),
    )
    return per_series.join(per_run, KEYS).select(
        *KEYS, "stored_rows", "distinct_hours", "runs", "multi_run_hours", "copy_rows"
    )


def stored_hour_revisions(stored: DataFrame) -> DataFrame:
    """Hours stored by two or more runs: the newest and the previous run's last price.

    Copies are collapsed first (one row per hour and run). The two newest runs
    of each hour are picked with ``row_number() <= 2``, which Spark evaluates
    with a per-group limit before the shuffle, so no hour's whole history is
    gathered in one place.
    """
    runs = stored.groupBy(*KEYS, "order_date", "run_id").agg(
        F.max("lastprice").alias("lastprice")
    )
    newest = Window.partitionBy(*KEYS, "order_date").orderBy(F.col("run_id").desc())
    top2 = runs.withColumn("rn", F.row_number().over(newest)).where(F.col("rn") <= 2)
    pairs = top2.groupBy(*KEYS, "order_date").agg(
        F.max(F.when(F.col("rn") == 1, F.struct("run_id", "lastprice"))).alias("new"),
        F.max(F.when(F.col("rn") == 2, F.struct("run_id", "lastprice"))).alias("old"),
    )
    return pairs.where(F.col("old").isNotNull()).select(
        *KEYS, "order_date",
        F.col("new.run_id").alias("new_run"),
        F.col("old.run_id").alias("old_run"),
        F.col("new.lastprice").alias("new_lastprice"),
        F.col("old.lastprice").alias("old_lastprice"),
        (~F.col("new.lastprice").eqNullSafe(F.col("old.lastprice"))).alias("changed"),
    )


def series_lookup(current: DataFrame, series: DataFrame, start, end) -> DataFrame:
    """Current rows of the listed series with ``start <= order_date < end``."""
    rows = current.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    return semi_join_keys(rows, series)
