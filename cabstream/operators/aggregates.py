"""Grouped aggregates: tumbling fare windows and zone-pair trip times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstream.functions.time import seconds_between
from cabstream.schemas import DROPOFF, PICKUP


def tumble(df: DataFrame, ts: str, size: str) -> DataFrame:
    """Add ``window_start``/``window_end`` of the aligned ``[start, end)`` window
    holding ``ts``; rows with a null ``ts`` fall in no window and are dropped."""
    w = F.window(F.col(ts), size)
    return df.where(F.col(ts).isNotNull()).withColumns(
        {"window_start": w.start, "window_end": w.end})


def fare_windows(trips: DataFrame, size: str = "1 minute", suffix: str = "min", newest: str | None = None) -> DataFrame:
    """Per pickup window: mean of non-null fares and number of rides (null fares count).

    The exact decimal sum is divided in double, as a decimal mean is cut after a few places.
    ``newest`` names a column whose greatest value in the window is added.
    """
    fares = F.count("fare_amount")
    windowed = tumble(trips, PICKUP, size)
    more = [] if newest is None else [F.max(newest).alias(newest)]
    return windowed.groupBy("window_start", "window_end").agg(
        F.when(fares > 0, F.sum("fare_amount").cast("double") / fares).alias(f"avg_fare_amount_per_{suffix}"),
        F.count(F.lit(1)).alias(f"num_rides_per_{suffix}"), *more,
    ).select(f"avg_fare_amount_per_{suffix}", f"num_rides_per_{suffix}", "window_start", "window_end", *([newest] if newest else []))


def trip_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_s", seconds_between(F.col(PICKUP), F.col(DROPOFF)))


def pair_stats(enriched: DataFrame, *more: Column) -> DataFrame:
    """Per ordered (pickup_zone, dropoff_zone): avg/min/max trip seconds and trip count.

    Input rows carry ``pickup_zone`` and ``dropoff_zone``. Null times are left
    out of the statistics but counted in ``num_trips``. ``more`` are further
    columns to group by.
    """
    return trip_seconds(enriched).groupBy("pickup_zone", "dropoff_zone", *more).agg(
        F.avg("trip_s").alias("avg_s"),
        F.min("trip_s").alias("min_s"),
        F.max("trip_s").alias("max_s"),
        F.count(F.lit(1)).alias("num_trips"),
    )


def slowest_pairs(stats: DataFrame, with_count: bool = False) -> DataFrame:
    """Pairs whose average equals the greatest non-null average; ties kept.

    Pairs are gathered by their average and the first group is unpacked, so the
    statistics are computed once and never compared with a second computation.
    There are at most as many pairs as the square of the number of zones.
    """
    cols = ["pickup_zone", "dropoff_zone", "avg_s"] + (["num_trips"] if with_count else [])
    ties = stats.where(F.col("avg_s").isNotNull()).groupBy(F.col("avg_s").alias("_avg")).agg(
        F.collect_list(F.struct(*cols)).alias("_pairs"))
    return ties.orderBy(F.desc("_avg")).limit(1).select(F.inline("_pairs"))


def anomalous_pairs(stats: DataFrame, factor: float = 10.0) -> DataFrame:
    """Pairs with a positive average whose longest trip is at least ``factor`` times it."""
    hit = (F.col("avg_s") > 0) & (F.col("max_s") >= F.lit(float(factor)) * F.col("avg_s"))
    return stats.where(hit).select("pickup_zone", "dropoff_zone", "avg_s", "max_s")


def fare_change_log(trips: DataFrame, batch: str = "batch_start", size: str = "1 minute",
                    suffix: str = "min") -> DataFrame:
    """The rows an update-mode fare sink appends when trips arrive in batches.

    ``batch`` orders the batches. For every batch, each window that gained a
    trip in it gets one row carrying the window's mean fare and ride count
    over all trips of that batch and the earlier ones (the exact decimal sum
    divided in double, as a wide decimal quotient would be cut to six
    places). Per-(window, batch)
    partials are summed cumulatively within each window, so the work is one
    aggregation and one window pass partitioned by window, not a replay.
    """
    partials = tumble(trips, PICKUP, size).groupBy("window_start", "window_end", batch).agg(
        F.sum("fare_amount").alias("_fare_sum"),
        F.count("fare_amount").alias("_fare_n"),
        F.count(F.lit(1)).alias("_rides"),
    )
    upto = Window.partitionBy("window_start").orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    fare_sum, fare_n = F.sum("_fare_sum").over(upto), F.sum("_fare_n").over(upto)
    return partials.select(
        F.when(fare_n > 0, fare_sum.cast("double") / fare_n).alias(f"avg_fare_amount_per_{suffix}"),
        F.sum("_rides").over(upto).alias(f"num_rides_per_{suffix}"),
        "window_start", "window_end", batch,
    )
