"""Small builders of test rows."""

from __future__ import annotations

import datetime as dt

from tickspark.schemas import LANDED_POLLS, RAW_TICKS

DAY = dt.datetime(2021, 12, 14)


def at(hhmm: str, day: dt.datetime = DAY) -> dt.datetime:
    h, m = hhmm.split(":")
    return day.replace(hour=int(h), minute=int(m))


def ticks_frame(spark, rows):
    """rows: (exchange, symbol, datetime, ask, bid, last[, loaded_at])."""
    full = [tuple(r) + (None,) * (7 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_TICKS)


def polls_frame(spark, rows):
    """rows: (poll_id, exchange, symbol, body, trades_body[, polled_at])."""
    full = []
    for r in rows:
        pid, ex, sym, body, trades = r[:5]
        polled = r[5] if len(r) > 5 else DAY
        full.append((pid, ex, sym, polled, body, trades))
    return spark.createDataFrame(full, LANDED_POLLS)


def rows_by_series(df, column="lastprice"):
    out = {}
    for r in df.orderBy("exchange", "symbol", "rkn").collect():
        out.setdefault(r["symbol"], []).append(r[column])
    return out
