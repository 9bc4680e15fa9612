"""Audits of a refresh before it is written: gap report and stored-versus-new diff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.schemas import HOURLY_PRICE_COLUMNS
from tickspark.session import KEYS


def gap_report(filled: DataFrame) -> DataFrame:
    """Per series: grid length, empty hours, NULLs left by filling, lost last hour.

    ``filled`` are new hourly rows with the hour's unfilled mean as
    ``observed_lastprice`` and the series' ``ticks_off_grid`` in observed hours.
    Only the last tick's hour can fall off a stepped grid, so ticks off the
    grid are that hour's ticks when it is lost.
    """
    off_grid = F.max("ticks_off_grid").cast("bigint")
    return filled.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("grid_hours"),
        F.count_if(F.col("observed_lastprice").isNull()).alias("empty_hours"),
        F.count_if(F.col("lastprice").isNull()).alias("null_after_fill"),
        (off_grid > 0).alias("lost_last_hour"),
        off_grid.alias("ticks_off_grid"),
    )


def _agrees(a, b, rel: float):
    both_null = a.isNull() & b.isNull()
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | (a.isNotNull() & b.isNotNull() & ((a == b) | close))


def stored_vs_new(current: DataFrame, new_rows: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Hour-by-hour comparison of current stored rows with recomputed rows."""
    old = current.select(*KEYS, "order_date", *[F.col(c).alias(f"old_{c}") for c in HOURLY_PRICE_COLUMNS],
                         F.lit(True).alias("in_old"))
    new = new_rows.select(*KEYS, "order_date", *[F.col(c).alias(f"new_{c}") for c in HOURLY_PRICE_COLUMNS],
                          F.lit(True).alias("in_new"))
    both = old.join(new, [*KEYS, "order_date"], "full_outer")
    same = None
    for c in HOURLY_PRICE_COLUMNS:
        cond = _agrees(F.col(f"old_{c}"), F.col(f"new_{c}"), rel)
        same = cond if same is None else same & cond
    status = (
        F.when(F.col("in_new").isNull(), F.lit("only_stored"))
        .when(F.col("in_old").isNull(), F.lit("only_new"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select(*KEYS, "order_date", status.alias("status"),
                       F.col("old_lastprice"), F.col("new_lastprice"))
