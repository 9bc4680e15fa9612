"""Exact comparison of two tables that may hold copies of a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unmatched_rows(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Per key: ``left_rows``, ``right_rows``, and ``left_only`` and ``right_only`` rows.

    Each row matches one row of the other table at most. NULL equals NULL only
    and NaN equals NaN only. Grouping takes 0.0 and -0.0 for equal, so a row also
    tells which of its numbers are -0.0; numbers among the keys become their
    shortest exact text.
    """
    columns = left.columns
    if sorted(columns) != sorted(right.columns):
        raise ValueError(f"columns differ: {columns} and {right.columns}")

    def exact(rows: DataFrame, in_left: int) -> DataFrame:
        numbers = [f.name for f in rows.select(*columns).schema if isinstance(f.dataType, T.DoubleType | T.FloatType)]
        texts = [F.col(c).cast("string").alias(c) if c in numbers and c in keys else F.col(c) for c in columns]
        negative = [F.when((F.col(c) == 0) & (F.col(c).cast("string") == "-0.0"), str(i)) for i, c in enumerate(numbers)]
        return rows.select(*texts, F.concat_ws(",", *negative).alias("_negative_zeros"), F.lit(in_left).alias("_left"))

    both = exact(left, 1).unionByName(exact(right, 0))
    alike = both.groupBy(*columns, "_negative_zeros").agg(F.sum("_left").alias("_l"), F.sum(1 - F.col("_left")).alias("_r"))
    return alike.groupBy(*keys).agg(
        F.sum("_l").alias("left_rows"), F.sum("_r").alias("right_rows"),
        F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))).alias("left_only"),
        F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))).alias("right_only"),
    )
