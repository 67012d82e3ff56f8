"""Loading trips through the topic into stored tables, with checks that none is lost or stored twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstream.config import job_dir
from cabstream.operators.aggregates import trip_seconds
from cabstream.operators.joins import join_both_zones
from cabstream.plans import views
from cabstream.schemas import DROPOFF, PICKUP, TRIP_NAMES, TRIP_SCHEMA
from cabstream.sources.messages import decode_trip_messages, encode_trip_json, publish_messages, stream_messages
from cabstream.sources.tables import table_path
from cabstream.sources.trips import scan_trip_parquet
from cabstream.sources.zones import scan_zone_parquet
from cabstream.streaming.jobs import start_append, start_trip_ingest
from cabstream.streaming.snapshots import SnapshotStore


def load_history(spark: SparkSession, raw: DataFrame, root: str, published: DataFrame | None = None) -> DataFrame:
    """Publish every trip of ``raw``, read the topic into the stored trip table under ``root``, and compare the counts.

    ``published`` may hold the messages if they were encoded before. Raises a RuntimeError if the table has more or
    fewer trips than ``raw``.
    """
    topic, table = f"{root}/topic", f"{root}/trips"
    publish_messages(encode_trip_json(raw) if published is None else published, topic)
    start_trip_ingest(spark, topic, table, f"{root}/checkpoint").awaitTermination()
    trips = spark.read.schema(TRIP_SCHEMA).parquet(table)
    sent, stored = raw.count(), trips.count()
    if sent != stored:
        raise RuntimeError(f"{sent} trips were published, but {stored} are stored in {table}")
    return trips


def historical_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole trip history, times unchanged, into a fresh stored trip table and return it."""
    return load_history(spark, spark.read.parquet(table_path(data_dir, "trip_records")), job_dir(spark, "historical_trip_load"))


def replay_free_trip_table(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Store each trip of the topic once, although the producer sends some messages again.

    Messages are the same if their bytes are. Spark's state store keeps a 32-byte digest of every message for good, so
    it doesn't matter how much later one comes again; on a cluster the session should use the RocksDB state store.
    Given the ``root`` of an earlier run, the job goes on from its checkpoint.
    """
    root = root or job_dir(spark, "replay_free_trip_table")
    messages = stream_messages(spark, table_path(data_dir, "trip_messages"), options=options)
    once = messages.select("value", F.unhex(F.sha2("value", 256)).alias("digest")).dropDuplicates(["digest"])
    start_append(decode_trip_messages(once, keep=()), f"{root}/trips", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(TRIP_SCHEMA).parquet(f"{root}/trips")


ALERT_COLUMNS = ["partition", "offset", "pickup_zone", "dropoff_zone", PICKUP, DROPOFF, "trip_s", "avg_s"]


def trip_time_alerts(trips: DataFrame, zones: DataFrame, history: DataFrame, factor: float = 10.0) -> DataFrame:
    """Trips that take at least ``factor`` times the average that ``history`` has for their two zones.

    ``history`` needs pickup_zone, dropoff_zone and avg_s. Zones without history and averages of zero or less never
    alert; zones without a name match each other.
    """
    usual = history.where("avg_s > 0").select(F.col("pickup_zone").alias("_from"), F.col("dropoff_zone").alias("_to"), "avg_s")
    timed = trip_seconds(join_both_zones(trips, zones))
    same = F.col("pickup_zone").eqNullSafe(F.col("_from")) & F.col("dropoff_zone").eqNullSafe(F.col("_to"))
    return timed.join(usual, same).where(F.col("trip_s") >= F.lit(float(factor)) * F.col("avg_s")).select(*ALERT_COLUMNS)


def live_trip_time_alerts(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Append an alert for each live trip that takes at least ten times as long as usual between its zones.

    What is usual is computed from the trip history when the job first starts and stored; restarts with the same
    ``root`` use the stored averages and go on from the checkpoint, so each alert is stored once.
    """
    root = root or job_dir(spark, "live_trip_time_alerts")
    zones = scan_zone_parquet(spark, table_path(data_dir, "taxi_zone"))
    frozen = SnapshotStore(spark, f"{root}/history")
    if frozen.latest_version() is None:
        frozen.commit(0, {"pairs": views.zone_pair_trip_times(scan_trip_parquet(spark, table_path(data_dir, "trip_records")), zones)})
    messages = stream_messages(spark, table_path(data_dir, "trip_messages"), options=options)
    trips = decode_trip_messages(messages, filtered=True).select("partition", "offset", *TRIP_NAMES)
    alerts = trip_time_alerts(trips, zones, frozen.read()["pairs"])
    start_append(alerts, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{root}/alerts")
