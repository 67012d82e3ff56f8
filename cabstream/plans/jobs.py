"""Batch jobs over a data folder holding the taxi tables as Parquet.

Each job takes ``(spark, data_dir)``, reads ``taxi_zone``, ``trip_records``,
``trip_messages`` or ``demo_test`` from ``data_dir`` and returns its result as a
DataFrame. Jobs that publish or store a table write it under the session's
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.config import job_dir
from cabstream.plans import reports, views
from cabstream.sources.messages import (
    decode_trip_messages as decode_messages, encode_trip_json, publish_messages, read_messages,
    reject_trip_messages)
from cabstream.sources.tables import read_table, table_path
from cabstream.sources.trips import (
    rebase_trip_times, scan_trip_parquet as scan_trips)
from cabstream.sources.zones import load_zone_dimension, scan_zone_parquet
from cabstream.streaming.fares import fare_sink
from cabstream.streaming.sinks import latest_by_key

# The clock the March 2025 recent-trip reports are pinned to, so reruns reproduce. None stands for the current time.
REPORT_CLOCK = "2025-03-14 18:00:00"
# The send time a replay of the historical file is anchored to.
REPLAY_ANCHOR = "2025-04-02 12:00:00"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_trips(spark, table_path(data_dir, "trip_records"))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_zone_parquet(spark, table_path(data_dir, "taxi_zone"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "trip_messages"))


# Ingest -------------------------------------------------------------------------

def zone_dimension_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the zone dimension table at ``target``, by default in a folder of this run, with the zone file."""
    return load_zone_dimension(spark, table_path(data_dir, "taxi_zone"),
                               target or f"{job_dir(spark, 'zone_dimension')}/taxi_zone")


def scan_trip_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trips(spark, data_dir)


def rebase_trip_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebase_trip_times(_trips(spark, data_dir), REPLAY_ANCHOR)


def live_trip_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every historical trip as a live message ending at the replay anchor."""
    raw = spark.read.parquet(table_path(data_dir, "trip_records"))
    topic = f"{job_dir(spark, 'live_replay')}/trip_topic"
    publish_messages(encode_trip_json(rebase_trip_times(raw, REPLAY_ANCHOR)), topic)
    return read_messages(spark, topic).select("partition", F.col("value").cast("string").alias("value"))


def decode_trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(_messages(spark, data_dir))


def trip_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undecodable messages to a quarantine table and return its content."""
    target = f"{job_dir(spark, 'trip_message_rejects')}/quarantine"
    reject_trip_messages(_messages(spark, data_dir)).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def ingested_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of decodable trip messages, replays and empty objects included."""
    return decode_messages(_messages(spark, data_dir), keep=()).select("vendorid").agg(
        F.count(F.lit(1)).alias("cnt"))


def live_view_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.live_view_misses(_messages(spark, data_dir))


def demo_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_by_key(read_table(spark, data_dir, "demo_test"))


# Views ---------------------------------------------------------------------------

def latest_1min_trip_data(spark: SparkSession, data_dir: str, as_of: views.Clock = REPORT_CLOCK) -> DataFrame:
    return views.latest_1min_trip_data(_trips(spark, data_dir), _zones(spark, data_dir), as_of)


def recent_dropoffs_raw(spark: SparkSession, data_dir: str, as_of: views.Clock = REPORT_CLOCK) -> DataFrame:
    return views.recent_dropoffs_raw(_trips(spark, data_dir), as_of)


def recent_trips_latest_first(spark: SparkSession, data_dir: str, as_of: views.Clock = REPORT_CLOCK) -> DataFrame:
    return views.recent_trips_latest_first(_trips(spark, data_dir), _zones(spark, data_dir), as_of)


def airport_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    from cabstream.operators.filters import airport_zones as airports
    return airports(_zones(spark, data_dir))


def airport_pickup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.airport_pickup_trips(_trips(spark, data_dir), _zones(spark, data_dir))


def total_airport_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.total_airport_pickups(_trips(spark, data_dir), _zones(spark, data_dir))


def airport_pu(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.airport_pu(_trips(spark, data_dir), _zones(spark, data_dir))


def latest_airport_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_airport_pickup(_trips(spark, data_dir), _zones(spark, data_dir))


def airport_pickups_1hr_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.airport_pickups_1hr_before(_trips(spark, data_dir), _zones(spark, data_dir))


def enrich_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.enrich_trips_with_zones(_trips(spark, data_dir), _zones(spark, data_dir))


def busiest_zones_1_min(spark: SparkSession, data_dir: str, as_of: views.Clock = REPORT_CLOCK) -> DataFrame:
    return views.busiest_zones_1_min(_trips(spark, data_dir), _zones(spark, data_dir), as_of)


def longest_trip_1_min(spark: SparkSession, data_dir: str, as_of: views.Clock = REPORT_CLOCK) -> DataFrame:
    return views.longest_trip_1_min(_trips(spark, data_dir), _zones(spark, data_dir), as_of)


def top_dropoff_zones_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_dropoff_zones_all_time(_trips(spark, data_dir), _zones(spark, data_dir))


def longest_trips_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.longest_trips_all_time(_trips(spark, data_dir), _zones(spark, data_dir))


def avg_fare_amt(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.avg_fare_amt(_trips(spark, data_dir))


def avg_fare_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.avg_fare_per_hour(_trips(spark, data_dir))


def avg_fare_windows_by_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.avg_fare_windows_by_rides(_trips(spark, data_dir))


def latest_dropoff_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_dropoff_time(_trips(spark, data_dir), _zones(spark, data_dir))


def busiest_pickup_zones_17h(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.busiest_pickup_zones_17h(_trips(spark, data_dir), _zones(spark, data_dir))


def zone_pair_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.zone_pair_trip_times(_trips(spark, data_dir), _zones(spark, data_dir))


def slowest_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.slowest_zone_pair(_trips(spark, data_dir), _zones(spark, data_dir))


def slowest_zone_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.slowest_zone_pair_count(_trips(spark, data_dir), _zones(spark, data_dir))


def zone_pair_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.zone_pair_anomalies(_trips(spark, data_dir), _zones(spark, data_dir))


# Reports ---------------------------------------------------------------------------

def daily_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_zone_revenue(_trips(spark, data_dir), _zones(spark, data_dir))


def hourly_zone_pair_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_zone_pair_trip_times(_trips(spark, data_dir), _zones(spark, data_dir))


def zone_pair_anomaly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_pair_anomaly_trips(_trips(spark, data_dir), _zones(spark, data_dir))


def hourly_zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_zone_cab_balance(_trips(spark, data_dir), _zones(spark, data_dir))


def hourly_fleet_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_fleet_occupancy(_trips(spark, data_dir))


def trip_file_screening(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write sound trips and faulty ones to two tables in one pass, and return the rows of both with their problems.

    They are the folders ``table=trips`` and ``table=quarantine`` of ``target``, by default a folder of this run.
    """
    screened = reports.screen_trips(_trips(spark, data_dir), _zones(spark, data_dir))
    target = target or job_dir(spark, "trip_file_screening")
    place = F.when(F.size("problems") == 0, "trips").otherwise("quarantine")
    screened.withColumn("table", place).write.partitionBy("table").parquet(target)
    return spark.read.schema(screened.schema).parquet(target).select(screened.columns)


# Fare sink ------------------------------------------------------------------------------------------

def _fare_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.avg_fare_change_log(views.hourly_batches(_messages(spark, data_dir)))


def avg_fare_change_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the change log of the per-minute fare windows to its sink and return the sink.

    Each hour's changes have their own folder in ``target``. Hours that are
    delivered again replace their equal, so a second run adds nothing.
    """
    log = _fare_change_log(spark, data_dir)
    target = target or f"{job_dir(spark, 'avg_fare_change_log')}/sink"
    log.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_start").parquet(target)
    return spark.read.schema(log.schema).parquet(target)


def _fare_sink(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Append the change log to the keyed fare sink, compact it and return its rows."""
    sink = fare_sink(spark, job_dir(spark, name))
    sink.append(_fare_change_log(spark, data_dir), 0)
    sink.compact()
    return sink.read().select("avg_fare_amount_per_min", "num_rides_per_min")


def avg_fare_sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted fare sink: one row for each pair of measures that was ever delivered."""
    return _fare_sink(spark, data_dir, "avg_fare_sink_table")


def avg_fare_sink_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.measure_extremes(_fare_sink(spark, data_dir, "avg_fare_sink_extremes"))
