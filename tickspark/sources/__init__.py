"""Readers and writers of the tick, poll, hourly and instrument tables."""

from tickspark.sources.tables import (
    read_hourly_prices,
    read_instruments,
    read_landed_polls,
    read_raw_ticks,
)

__all__ = ["read_hourly_prices", "read_instruments", "read_landed_polls", "read_raw_ticks"]
