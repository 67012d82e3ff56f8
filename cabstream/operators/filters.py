"""Row filters used by the views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.functions.time import ntz_literal, span

AIRPORT_SUFFIX = "Airport"
MAIN_AIRPORT_BOROUGH = "Eastholm"
MAIN_AIRPORT_ZONE = "Kestrel Airport"


def clock(as_of: dt.datetime | str | Column | None) -> Column:
    """The given time, or the current one in the session's time zone."""
    if as_of is None:
        return F.localtimestamp()
    return as_of if isinstance(as_of, Column) else ntz_literal(as_of)


def after(df: DataFrame, ts: str, as_of: dt.datetime | str | Column | None, window: dt.timedelta,
          inclusive: bool = False) -> DataFrame:
    """Rows whose ``ts`` is after ``as_of - window``; there is no upper bound."""
    edge = clock(as_of) - span(window)
    return df.where(F.col(ts) >= edge if inclusive else F.col(ts) > edge)


def airport_zones(zones: DataFrame) -> DataFrame:
    """Zones whose name ends with exactly 'Airport' (case-sensitive, no trailing space)."""
    return zones.where(F.col("zone").endswith(AIRPORT_SUFFIX))


def zone_named(zones: DataFrame, borough: str, zone: str) -> DataFrame:
    """Zone rows with exactly this borough and zone name."""
    return zones.where((F.col("borough") == F.lit(borough)) & (F.col("zone") == F.lit(zone)))
