"""Data-quality operators over raw ticks: validation, profiling, freshness, lateness.

Counts that need distinct values per series (copies, repeated times, distinct
hours) are computed in aggregation levels, finest key first. Each level
combines partially before its shuffle, so a hot series or a tick time
repeated over many rows is collapsed map-side rather than gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions import clean_price, floor_hour, micros_between
from tickspark.schemas import PRICE_COLUMNS, RAW_TICKS
from tickspark.session import KEYS

RAW_COLUMNS = RAW_TICKS.fieldNames()


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def validate_ticks(raw: DataFrame, min_time, max_time) -> DataFrame:
    """Every raw tick with a ``reason``: the first defect found, NULL when valid.

    Reasons: ``null_time``; ``out_of_range`` (``datetime < min_time`` or
    ``>= max_time``); ``no_price`` (all three prices NULL or NaN). NaN prices
    are returned as NULL; nothing else changes. Row-local, so it streams too.
    """
    lo, hi = F.lit(min_time).cast("timestamp_ntz"), F.lit(max_time).cast("timestamp_ntz")
    reason = (
        F.when(F.col("datetime").isNull(), F.lit("null_time"))
        .when((F.col("datetime") < lo) | (F.col("datetime") >= hi), F.lit("out_of_range"))
        .when(_missing("askPrice") & _missing("bidPrice") & _missing("lastPrice"), F.lit("no_price"))
    )
    return raw.select(
        *KEYS, "datetime", *[clean_price(c).alias(c) for c in PRICE_COLUMNS], "loaded_at",
        reason.alias("reason"),
    )


def tick_quality(raw: DataFrame) -> DataFrame:
    """Per series: rows, NULL times, exact copies, repeated tick times, missing prices."""
    # NaN is normalised so that NaN equals NaN when grouping rows.
    rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_time = rows.groupBy(*KEYS, "datetime").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.when(_missing(c), F.col("n")).otherwise(0)).alias(f"null_{c}") for c in PRICE_COLUMNS],
    )
    timed = F.col("datetime").isNotNull()
    return per_time.groupBy(*KEYS).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(~timed, F.col("rows")).otherwise(0)).cast("bigint").alias("null_time"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("exact_copies"),
        (F.sum(F.when(timed, F.col("rows")).otherwise(0)) - _count_if(timed)).cast("bigint")
        .alias("repeated_times"),
        F.sum("null_askPrice").cast("bigint").alias("null_ask"),
        F.sum("null_bidPrice").cast("bigint").alias("null_bid"),
        F.sum("null_lastPrice").cast("bigint").alias("null_last"),
    )


def stale_series(ticks: DataFrame, as_of, max_age_hours: float) -> DataFrame:
    """Series whose newest tick at or before ``as_of`` is older than ``max_age_hours``."""
    at = F.lit(as_of).cast("timestamp_ntz")
    last = ticks.where(F.col("datetime") <= at).groupBy(*KEYS).agg(
        F.max("datetime").alias("last_tick")
    )
    age = micros_between(at, F.col("last_tick")) / F.lit(3_600_000_000.0)
    return last.select(*KEYS, "last_tick", age.alias("age_hours"),
                       (age > F.lit(float(max_age_hours))).alias("stale"))


def late_tick_impact(raw: DataFrame, cutoff) -> DataFrame:
    """Series with ticks loaded after ``cutoff``: how many, which hours, and
    whether they move the series' first tick (which shifts every grid position)."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    late = F.col("loaded_at") > cut
    per_hour = raw.where(F.col("datetime").isNotNull()).groupBy(
        *KEYS, floor_hour("datetime").alias("hour")
    ).agg(
        _count_if(late).alias("late_n"),
        F.min(F.when(late, F.col("datetime"))).alias("late_min"),
        F.min(F.when(~late, F.col("datetime"))).alias("early_min"),
    )
    per_series = per_hour.groupBy(*KEYS).agg(
        F.sum("late_n").cast("bigint").alias("late_ticks"),
        _count_if(F.col("late_n") > 0).alias("late_hours"),
        F.min("late_min").alias("earliest_late"),
        F.min("early_min").alias("earliest_earlier"),
    )
    return per_series.where(F.col("late_ticks") > 0).select(
        *KEYS, "late_ticks", "late_hours", "earliest_late",
        (F.col("earliest_earlier").isNull() | (F.col("earliest_late") < F.col("earliest_earlier")))
        .alias("moves_first"),
    )


def watchlist_coverage(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Instruments reconciled with the tick table, one row per series in either."""
    seen = raw.groupBy(*KEYS).agg(
        F.count("datetime").alias("n_ticks"),
        F.min("datetime").alias("first_tick"),
        F.max("datetime").alias("last_tick"),
    )
    listed = instruments.groupBy(*KEYS).agg(F.max("on_watchlist").alias("on_watchlist")).withColumn(
        "listed", F.lit(True)
    )
    both = listed.join(seen, KEYS, "full_outer")
    return both.select(
        *KEYS,
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("on_watchlist"), F.lit(False)).alias("on_watchlist"),
        F.coalesce(F.col("n_ticks"), F.lit(0)).cast("bigint").alias("n_ticks"),
        "first_tick", "last_tick",
    )
