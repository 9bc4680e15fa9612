"""Price and time parsing of payload text."""

import datetime as dt

from pyspark.sql import functions as F

from tickspark.functions import parse_integer, parse_price, parse_utc_timestamp


def test_parse_price_accepts_plain_numbers_only(spark):
    cases = {
        "101.5": 101.5, "+1.5": 1.5, "-2": -2.0, ".5": 0.5, "1.": 1.0, "1e3": 1000.0, "1.0E-5": 1e-05,
        "n/a": None, "NaN": None, "Infinity": None, "": None, "-": None, "null": None,
        "1,234.5": None, " 1.5": None, "1.5 ": None, '{"x":1}': None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.p for r in df.select("t", parse_price("t").alias("p")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_parse_integer(spark):
    df = spark.createDataFrame([("1639506360000",), ("1.5",), ("abc",), ("-7",), (None,)], "t string")
    got = [r.i for r in df.select(parse_integer("t").alias("i")).collect()]
    assert got == [1639506360000, None, None, -7, None]


def test_parse_utc_timestamp(spark):
    df = spark.createDataFrame([("2021-12-14T21:26:00+03:00",), ("2021-12-14T18:26:00.123Z",),
                                ("2026-02-03 10:26:00.000",), ("garbage",), (None,)], "t string")
    got = [r.u for r in df.select(parse_utc_timestamp(F.col("t")).alias("u")).collect()]
    assert got == [dt.datetime(2021, 12, 14, 18, 26), dt.datetime(2021, 12, 14, 18, 26, 0, 123000),
                   dt.datetime(2026, 2, 3, 10, 26), None, None]
