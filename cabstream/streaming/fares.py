"""The per-minute fare windows of the trip stream and the sink that gets their changes.

Both are streaming aggregations in update mode without a watermark, so no trip
is too late: whenever one arrives, its window is revised and sent again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstream.operators.aggregates import fare_windows
from cabstream.plans.views import hourly_batches
from cabstream.schemas import MESSAGE_SCHEMA
from cabstream.streaming.sinks import KeyedTarget
from cabstream.streaming.snapshots import each_batch, file_system, folder_names

MEASURES = "avg_fare_amount_per_min double, num_rides_per_min bigint"
WINDOW_COLUMNS = ["avg_fare_amount_per_min", "num_rides_per_min", "window_start", "window_end"]


def start_fare_windows(spark: SparkSession, trips: DataFrame, root: str,
                       trigger: dict | None = None) -> tuple[StreamingQuery, KeyedTarget]:
    """Append each micro-batch's changed windows to a target whose key is the window."""
    target = KeyedTarget(spark, f"{root}/windows", f"{MEASURES}, window_start timestamp_ntz, window_end timestamp_ntz, batch bigint",
                         ["window_start"], "batch")
    query = each_batch(fare_windows(trips), lambda rows, batch: target.append(rows.withColumn("batch", F.lit(batch).cast("bigint")), batch),
                       f"{root}/checkpoint", "update", trigger)
    return query, target


def current_fare_windows(target: KeyedTarget) -> DataFrame:
    return target.read().select(*WINDOW_COLUMNS)


def fare_sink(spark: SparkSession, root: str) -> KeyedTarget:
    """The sink of fare changes: it keeps all that was appended, and compacts to one row for each pair of measures."""
    return KeyedTarget(spark, f"{root}/sink", f"{MEASURES}, batch_start timestamp", ["avg_fare_amount_per_min", "num_rides_per_min"], "batch_start")


def deliver_hours(spark: SparkSession, messages: DataFrame, root: str) -> KeyedTarget:
    """Send the fare changes of each broker hour in ``messages`` to the sink, one micro-batch an hour.

    The hours (UTC) must be over, and come in order: call this once an hour or for many at once. Messages of an hour
    are handed over in one step and Spark's checkpoint tells which were read, so a run that stopped anywhere is
    taken up by the next call with the same ``root``. Hours that were handed over before are passed by.
    """
    sink, handed_over = fare_sink(spark, root), f"{root}/hours"

    def send() -> None:
        topic = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{handed_over}/*")
        changes = fare_windows(hourly_batches(topic), newest="batch_start")
        each_batch(changes, sink.append, f"{root}/checkpoint", "update").awaitTermination()

    known = folder_names(spark, handed_over)
    if known:
        send()
    hour = F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))
    hours = sorted(r["hour"] for r in messages.select(hour.alias("hour")).distinct().collect())
    for number in hours:
        if f"{number:09d}" not in known:
            start, end = (F.timestamp_seconds(F.lit(3600 * n)) for n in (number, number + 1))
            written = f"{root}/written/{uuid.uuid4().hex}"
            messages.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)).write.parquet(written)
            files, source = file_system(spark, written)
            files.mkdirs(file_system(spark, handed_over)[1])
            if not files.rename(source, file_system(spark, f"{handed_over}/{number:09d}")[1]):
                raise OSError(f"could not hand over {written}")
            send()
    return sink
