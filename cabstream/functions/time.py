"""Time arithmetic on wall-clock (timestamp without zone) columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Epoch milliseconds that fit the timestamp range (years 1 to 9999).
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def ntz_literal(value: dt.datetime | str) -> Column:
    """A timestamp-without-zone literal from a datetime or 'YYYY-MM-DD hh:mm:ss' text."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def epoch_ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds read as UTC wall time; out-of-range values give null."""
    in_range = ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))
    return F.when(in_range, F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH)))


def ntz_to_epoch_ms(ts: Column) -> Column:
    """Wall time read as UTC, as epoch milliseconds rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)
    return F.floor(micros / F.lit(1000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """end minus start in seconds, fractions kept, negative if end precedes start."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def span(value: dt.timedelta) -> Column:
    """A day-time interval literal for a timedelta (microsecond precision)."""
    micros = int(value / dt.timedelta(microseconds=1))
    return F.make_dt_interval(secs=F.lit(micros / 1e6).cast("decimal(18,6)"))
