"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators.resample import prepare_ticks
from tickspark.session import prepare_session, table_path
from tickspark.sources.tables import (
    read_hourly_prices,
    read_instruments,
    read_landed_polls,
    read_poll_landings,
    read_raw_ticks,
)


def raw_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The raw tick table ``<root>/raw_ticks.parquet``."""
    prepare_session(spark)
    return read_raw_ticks(spark, table_path(root, "raw_ticks"))


def ticks(spark: SparkSession, root: str) -> DataFrame:
    """Raw ticks prepared for resampling (non-NULL time, NaN as NULL)."""
    return prepare_ticks(raw_ticks(spark, root))


def hourly_prices(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_hourly_prices(spark, table_path(root, "hourly_prices"))


def instruments(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_instruments(spark, table_path(root, "instruments"))


def landed_polls(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_landed_polls(spark, table_path(root, "landed_polls"))


def poll_landings(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return read_poll_landings(spark, table_path(root, "poll_landings"))
