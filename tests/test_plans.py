"""Plan checks: no Python operators, pushdown to the scan, one tick scan per resample."""

import datetime as dt
import os

from pyspark.sql import functions as F
from tickspark.jobs.refresh import hourly_gap_report
from tickspark.operators.resample import hour_grid, prepare_ticks
from tickspark.plans.refresh import new_hourly_rows, resample_hourly
from tickspark.sources.tables import read_raw_ticks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_resample_plan(spark, data_dir):
    raw = read_raw_ticks(spark, os.path.join(data_dir, "sf0.01", "raw_ticks.parquet"))
    df = resample_hourly(prepare_ticks(raw.where(F.col("exchange") == "binance")), fill="linear")
    p = plan(df)
    assert not any(n in p for n in PYTHON_NODES)
    assert p.count("FileScan parquet") == 1
    pushed = p.split("PushedFilters: [")[1].split("]")[0]
    for f in ("IsNotNull(exchange)", "IsNotNull(datetime)", "EqualTo(exchange,binance)"):
        assert f in pushed
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert "loaded_at" not in read_schema


def test_refresh_rows_plan(spark, data_dir):
    raw = read_raw_ticks(spark, os.path.join(data_dir, "sf0.01", "raw_ticks.parquet"))
    p = plan(new_hourly_rows(prepare_ticks(raw), 7))
    assert not any(n in p for n in PYTHON_NODES)
    # Every window is partitioned by series: nothing is gathered into one partition.
    assert "SinglePartition" not in p
    assert p.count("Exchange hashpartitioning") == 2
    assert p.count("FileScan parquet") == 1
    assert "BroadcastExchange" not in p and "SortMergeJoin" not in p


def test_grid_rows_come_from_several_tasks(spark):
    bounds = spark.createDataFrame(
        [("binance", "LONG", dt.datetime(1970, 1, 1, 0, 30), dt.datetime(2026, 1, 1, 0, 10))],
        "exchange string, symbol string, first_tick timestamp_ntz, last_tick timestamp_ntz")
    grid = hour_grid(bounds)
    assert grid.select(F.spark_partition_id()).distinct().count() > 1
    hours = (dt.datetime(2026, 1, 1) - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1)
    assert grid.agg(F.count("*"), F.max("rkn"), F.countDistinct("order_date"), F.max("order_date")).first()[:] == (
        hours, hours, hours, dt.datetime(2025, 12, 31, 23))
