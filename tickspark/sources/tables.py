"""Table scans with fixed schemas.

Each reader takes the path of a Parquet table (a file or a folder, partitioned
by ``exchange``/``symbol`` or flat) and applies the library's schema, so that
column pruning and filter pushdown reach the Parquet scan and nothing depends
on schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_raw_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Raw ticks: exchange, symbol, datetime, askPrice, bidPrice, lastPrice, loaded_at."""
    return _read(spark, path, schemas.RAW_TICKS)


def read_landed_polls(spark: SparkSession, path: str) -> DataFrame:
    """Landed exchange responses, one record per poll."""
    return _read(spark, path, schemas.LANDED_POLLS)


def read_poll_landings(spark: SparkSession, path: str) -> DataFrame:
    """When each poll record landed, and in which landing batch."""
    return _read(spark, path, schemas.POLL_LANDINGS)


def read_hourly_prices(spark: SparkSession, path: str) -> DataFrame:
    """Stored hourly rows of earlier refresh runs, with their run_id."""
    return _read(spark, path, schemas.STORED_HOURLY)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    """Listed instruments and the watchlist flag."""
    return _read(spark, path, schemas.INSTRUMENTS)
