"""Open, high, low and close of the last price at several period lengths."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions import clean_price
from tickspark.session import KEYS


def price_candles(raw: DataFrame, lengths) -> DataFrame:
    """exchange, symbol, minutes, period_start, open, high, low, close, n_ticks.

    ``lengths`` are different whole numbers of minutes; periods of each length
    follow each other from 1970-01-01 00:00. Ticks are read once, into periods of
    the greatest length that divides all others. What is kept of such a period
    (its first and last tick, extremes and number of ticks) is enough to build
    the longer ones, so only few rows are grouped once more for each length.

    Of ticks at the same time, the one loaded first opens and the one loaded last
    closes, then the lower and the higher price. Periods without ticks are absent.
    """
    lengths = list(lengths)
    if not lengths or len(set(lengths)) < len(lengths) or any(m != int(m) or m < 1 for m in lengths):
        raise ValueError("lengths must be different whole numbers of minutes")
    shortest = math.gcd(*lengths)
    price, minute = clean_price("lastPrice"), F.floor(F.unix_micros(F.col("datetime").cast("timestamp")) / 60_000_000)
    ticks = raw.select(*KEYS, (F.floor(minute / shortest) * shortest).alias("minute"),
                       F.struct("datetime", "loaded_at", price.alias("price")).alias("tick"))
    parts = ticks.where("tick.datetime is not null and tick.price is not null").groupBy(*KEYS, "minute").agg(
        F.min("tick").alias("first"), F.max("tick").alias("last"), F.max("tick.price").alias("high"),
        F.min("tick.price").alias("low"), F.count("*").alias("n_ticks"))
    period = F.explode(F.array(*[F.lit(int(m)) for m in lengths])).alias("minutes")
    start = (F.floor(F.col("minute") / F.col("minutes")) * F.col("minutes")).alias("start")
    candles = parts.select("*", period).groupBy(*KEYS, "minutes", start).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("n_ticks").alias("n_ticks"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return candles.select(
        *KEYS, "minutes", F.timestamp_add("MINUTE", F.col("start"), epoch).alias("period_start"),
        F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "n_ticks")
