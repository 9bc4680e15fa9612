"""Compaction of the tick table, and the exact comparison of tables."""

import os

import pytest
from tickspark.operators.compare import unmatched_rows
from tickspark.plans.compaction import series_files

KEYS = ["exchange", "symbol"]


def files_of(spark, table):
    return {(r.exchange, r.symbol): r.files for r in series_files(spark, table).collect()}


def test_rows_match_exactly(spark):
    """Copies count, and NULL, NaN, 0.0 and -0.0 are four values."""
    frame = lambda rows: spark.createDataFrame(rows, "k string, v double, s string")
    left = [("a", 0.0, "x"), ("a", 0.0, "x"), ("b", None, None), ("c", float("nan"), ""), ("d", 0.1 + 0.2, "é"), ("e", 1.0, "y")]
    right = [("a", -0.0, "x"), ("a", 0.0, "x"), ("b", None, None), ("c", None, ""), ("d", 0.3, "é"), ("f", 1.0, "y"), ("f", 1.0, "y")]
    got = {r.k: tuple(r)[1:] for r in unmatched_rows(frame(left), frame(right), ["k"]).collect()}
    assert got == {"a": (2, 2, 1, 1), "b": (1, 1, 0, 0), "c": (1, 1, 1, 1), "d": (1, 1, 1, 1), "e": (1, 0, 1, 0), "f": (0, 2, 0, 2)}
