"""Ordering, top-k and explicit positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstream.config import job_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: each partition keeps its own top k and
    only those candidates meet in the final merge (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def count_top_k(df: DataFrame, key: str, count_name: str, k: int) -> DataFrame:
    """Count rows per ``key`` and keep the ``k`` largest counts, ties by key
    ascending with a null key first. Counting is partial per partition first,
    so a hot key costs one row per partition in the shuffle."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.desc(count_name), F.asc_nulls_first(key)], k)


def trip_order(distance: str = "trip_distance") -> list[Column]:
    """Longest first (null distance first), then times and zone names ascending."""
    return [
        F.desc_nulls_first(distance),
        F.asc_nulls_first("tpep_pickup_datetime"),
        F.asc_nulls_first("tpep_dropoff_datetime"),
        F.asc_nulls_first("pickup_zone"),
        F.asc_nulls_first("dropoff_zone"),
    ]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", dtype: str = "int") -> DataFrame:
    """Number rows 1, 2, 3 ... without gaps in ``order``, without a one-task window.

    The rows are sorted once and stored with their partition and their place in
    it: ``monotonically_increasing_id`` rises with the sort order inside each
    partition, its low 33 bits counting rows from zero. A table with one row
    per partition then supplies the number of rows in all earlier partitions.
    Both read the same stored rows, so they agree on where partitions end.
    """
    spark, path = df.sparkSession, job_dir(df.sparkSession, "sorted")
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    tagged.write.parquet(path)
    stored = spark.read.schema(tagged.schema).parquet(path)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return stored.join(F.broadcast(offsets), "_part").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_offset") + local + F.lit(1)).cast(dtype).alias(name))


def group_medians(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """The exact median of the non-null values of each group: the middle one, or the mean of the middle two.

    All values are sorted once over many tasks, so a group with a large share of
    the rows is spread over several. The groups themselves must be few: a row for
    each is broadcast to pick the middle positions.
    """
    placed = with_position(df.where(F.col(value).isNotNull()).select(group, value), [F.asc(group), F.asc(value)], "_at", "bigint")
    places = placed.groupBy(F.col(group).alias("_of")).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    middle = F.col("_first") + F.col("_last")
    either = F.col("_at").isin(F.floor(middle / 2), F.ceil(middle / 2))
    return placed.join(F.broadcast(places), F.col(group).eqNullSafe(F.col("_of")) & either).groupBy(group).agg(F.avg(value).alias(name))
