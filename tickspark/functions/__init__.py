"""Column expressions shared by the operators; all are built-in Spark functions."""

from tickspark.functions.prices import (
    clean_price,
    day_of,
    floor_hour,
    hours_between,
    micros_between,
    is_epoch_millis,
    parse_epoch_millis,
    parse_integer,
    parse_price,
    parse_utc_timestamp,
    seconds_between,
)

__all__ = [
    "clean_price",
    "day_of",
    "floor_hour",
    "hours_between",
    "micros_between",
    "is_epoch_millis",
    "parse_epoch_millis",
    "parse_integer",
    "parse_price",
    "parse_utc_timestamp",
    "seconds_between",
]
