"""Session settings and zone independence of the time functions."""

import datetime as dt

from pyspark.sql import functions as F

from tickspark.functions import floor_hour, hours_between, parse_epoch_millis
from tickspark.session import checkpoint_root, shared_dir


def test_shared_dir_is_under_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    a, b = shared_dir(spark, "x"), shared_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_time_functions_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),)], "t timestamp_ntz")
        r = df.select(
            floor_hour("t").alias("h"),
            parse_epoch_millis(F.lit(1639506360123)).alias("e"),
            hours_between(F.lit(dt.datetime(2026, 3, 8, 3, 40)).cast("timestamp_ntz"),
                          F.lit(dt.datetime(2026, 3, 8, 1, 50)).cast("timestamp_ntz")).alias("d"),
        ).first()
        # 02:30 does not exist in New York that day; as UTC wall time it floors to 02:00.
        assert r.h == dt.datetime(2026, 3, 8, 2, 0)
        assert r.e == dt.datetime(2021, 12, 14, 18, 26, 0, 123000)
        assert r.d == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
