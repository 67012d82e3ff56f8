"""Historical trip files: schema normalisation and time rebasing."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.functions.time import ntz_literal
from cabstream.schemas import DROPOFF, PICKUP, TRIP_COLUMNS


def normalize_trips(raw: DataFrame) -> DataFrame:
    """Map any trip file layout onto the 19-column trip schema.

    Source columns match case-insensitively (``Airport_fee`` gives
    ``airport_fee``); extra source columns are dropped, missing ones are null.
    Measures become decimal(18,4), rounded half away from zero, or null when
    they do not fit.
    """
    by_lower = {c.lower(): c for c in raw.columns}
    cols: list[Column] = []
    for name, dtype in TRIP_COLUMNS:
        src = by_lower.get(name)
        if src is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(dtype).alias(name))
    return raw.select(*cols)


def scan_trip_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read historical trip Parquet (a file, folder or glob) into the trip schema.

    Files may miss columns. Where a column's type differs between files, such as
    int and bigint ids, each layout is read and converted on its own.
    """
    try:
        return normalize_trips(spark.read.option("mergeSchema", "true").parquet(path))
    except Py4JJavaError as mixed:
        if "CANNOT_MERGE_SCHEMAS" not in str(mixed.java_exception):
            raise
    layouts: dict[str, list[str]] = {}
    for file in spark.read.parquet(path).inputFiles():
        layouts.setdefault(spark.read.parquet(file).schema.json(), []).append(file)
    return reduce(DataFrame.unionByName, (normalize_trips(spark.read.parquet(*files)) for files in layouts.values()))


def rebase_trip_times(trips: DataFrame, anchor: dt.datetime | str | Column) -> DataFrame:
    """Shift every trip so it ends at ``anchor`` and keeps its duration.

    Dropoff becomes the anchor; pickup becomes anchor minus the original
    duration, so negative durations survive. A null time gives a null pickup.
    """
    at = anchor if isinstance(anchor, Column) else ntz_literal(anchor)
    duration = F.col(DROPOFF) - F.col(PICKUP)
    out = trips.withColumns({PICKUP: at - duration, DROPOFF: at})
    return out.select(*[c for c in trips.columns])
