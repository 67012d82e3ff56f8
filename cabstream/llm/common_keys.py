"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that stay together.
PART = 1000
#: Keys that may be dealt to several tasks; each of the others has less than a thousandth of all rows.
COMMON = 1000


def join_dealt(rows: DataFrame, table: DataFrame, key: str, by: str, part: int = PART, common: int = COMMON) -> DataFrame:
    """Left join of ``rows`` with ``table``, dealing the rows of very common keys to several tasks.

    ``table`` has one row for each value of ``key`` and says in ``copies`` how many
    of the rows have it. The ``common`` most frequent keys are sent to all tasks; their
    rows are dealt to parts of about ``part`` rows, and their row of ``table`` is
    repeated for each part. Rows whose key is null match nothing and are spread as
    well. The part follows from a hash of the column ``by``, which should differ
    between rows, so a task that runs again deals its rows alike. Returns the columns of ``rows`` and those of ``table`` but key and copies.
    """
    parts = F.ceil(F.col("copies") / part)
    frequent = (table.where(F.col("copies") > part).orderBy(F.desc("copies"), key).limit(common)
                .select(F.col(key).alias("_frequent"), parts.alias("_parts")))
    dealt = (rows.join(F.broadcast(frequent), F.col(key) == F.col("_frequent"), "left")
             .withColumn("_part", F.pmod(F.xxhash64(by), F.when(F.col(key).isNull(), F.lit(common)).otherwise(F.coalesce("_parts", F.lit(1)))))
             .drop("_frequent", "_parts"))
    repeated = (table.join(F.broadcast(frequent), F.col(key) == F.col("_frequent"), "left")
                .withColumn("_of_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1)))
                .withColumnRenamed(key, "_of_key").drop("copies", "_frequent", "_parts"))
    return dealt.join(repeated, (F.col(key) == F.col("_of_key")) & (F.col("_part") == F.col("_of_part")), "left").drop("_part", "_of_key", "_of_part")
