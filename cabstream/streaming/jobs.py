"""Streaming jobs over the trip topic and the demo table.

Each ``start_*`` function starts one Structured Streaming query and returns
it; the trigger defaults to ``availableNow`` (drain what is there, then stop)
and can be any trigger, such as ``{"processingTime": "10 seconds"}`` for a
job that runs continuously. Each job function of ``(spark, data_dir)`` runs
its stream over the tables in ``data_dir`` to the end and returns the view
as a batch DataFrame read from what the stream stored, so every result below
came through the streaming path.

All checkpoints and stored tables live under the session's checkpoint folder
(``spark.checkpoint.dir``), so a restarted driver resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstream.config import job_dir
from cabstream.operators.aggregates import anomalous_pairs, slowest_pairs
from cabstream.operators.ranking import trip_order, with_position
from cabstream.plans import views
from cabstream.schemas import DEMO_SCHEMA, TRIP_NAMES, TRIP_SCHEMA
from cabstream.sources.messages import decode_trip_messages, read_messages, stream_messages
from cabstream.sources.tables import stream_glob, table_path
from cabstream.sources.zones import load_zone_dimension, scan_zone_parquet
from cabstream.streaming import maintained as M
from cabstream.streaming.fares import current_fare_windows, deliver_hours, start_fare_windows
from cabstream.streaming.sinks import KeyedTarget
from cabstream.streaming.snapshots import RunningView, SnapshotStore, State, Step, each_batch, folder_names, maintain

Trigger = dict | None


# Sources -----------------------------------------------------------------------------------

def decoded_trip_stream(spark: SparkSession, messages_path: str, fmt: str = "parquet",
                        options: dict[str, str] | None = None) -> DataFrame:
    """The trip topic from its earliest message, decoded; undecodable payloads are skipped."""
    return decode_trip_messages(stream_messages(spark, messages_path, fmt, options), keep=())


def stored_trip_stream(spark: SparkSession, table: str) -> DataFrame:
    """The stored trip table as a stream: rows already there first, then appended ones."""
    return spark.readStream.schema(TRIP_SCHEMA).parquet(table)


def demo_stream(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    return spark.readStream.schema(DEMO_SCHEMA).options(**(options or {})).parquet(stream_glob(path))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


# Append-only jobs ------------------------------------------------------------------------------

def start_append(rows: DataFrame, target: str, checkpoint: str, trigger: Trigger = None) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's own log plus the
    checkpoint make this exactly-once across restarts: a replayed batch
    rewrites nothing that was committed, and readers see committed files only."""
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_trip_ingest(spark: SparkSession, messages_path: str, table: str, checkpoint: str,
                      trigger: Trigger = None, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> StreamingQuery:
    """Ingest the trip topic from its earliest message into the stored trip table."""
    trips = decoded_trip_stream(spark, messages_path, fmt, options).select(*TRIP_NAMES)
    return start_append(trips, table, checkpoint, trigger)


def start_enrich(trips: DataFrame, zones: DataFrame, target: str, checkpoint: str,
                 trigger: Trigger = None) -> StreamingQuery:
    """Append trips with both zone names and boroughs (stream-static broadcast join)."""
    return start_append(views.enrich_trips_with_zones(trips, zones), target, checkpoint, trigger)


def start_airport_pu(trips: DataFrame, zones: DataFrame, target: str, checkpoint: str,
                     trigger: Trigger = None) -> StreamingQuery:
    return start_append(views.airport_pu(trips, zones), target, checkpoint, trigger)


# Maintained views ----------------------------------------------------------------------------------

class MaintainedView:
    """A stream folded into a SnapshotStore by ``step``, read by ``read``."""

    def __init__(self, spark: SparkSession, root: str, step: Step, empty: DataFrame,
                 appended: tuple[str, ...] = (),
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.step = step
        self.empty = empty
        self.prepare = prepare
        self.store = SnapshotStore(spark, f"{root}/state", appended)

    def start(self, source: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        return maintain(source, self.store, self.step, f"{self.root}/checkpoint", trigger,
                        prepare=self.prepare)

    def run(self, source: DataFrame) -> MaintainedView:
        _run(self.start(source))
        return self

    def state(self) -> State:
        """The newest committed state, or the state of an empty stream."""
        state = self.store.read()
        return state if state is not None else self.step(None, self.empty, 0)


def _empty_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TRIP_SCHEMA)


def _view(spark: SparkSession, name: str, step: Step, empty: DataFrame | None = None,
          appended: tuple[str, ...] = (),
          prepare: Callable[[DataFrame], DataFrame] | None = None) -> MaintainedView:
    return MaintainedView(spark, job_dir(spark, name), step,
                          _empty_trips(spark) if empty is None else empty, appended, prepare)


def decode_batch(messages: DataFrame) -> DataFrame:
    """Decoded trips of one micro-batch of raw messages."""
    return decode_trip_messages(messages, keep=())


def _raw_inputs(spark: SparkSession, data_dir: str,
                options: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The zone table and the raw trip topic, for views that decode inside each micro-batch."""
    zones = scan_zone_parquet(spark, table_path(data_dir, "taxi_zone"))
    return zones, stream_messages(spark, table_path(data_dir, "trip_messages"), options=options)


def _inputs(spark: SparkSession, data_dir: str,
            options: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The zone table and the decoded trip topic; ``options`` go to the stream
    source, such as ``maxFilesPerTrigger`` to bound each micro-batch."""
    zones = scan_zone_parquet(spark, table_path(data_dir, "taxi_zone"))
    trips = decoded_trip_stream(spark, table_path(data_dir, "trip_messages"), options=options)
    return zones, trips


def _maintained(spark: SparkSession, data_dir: str, name: str,
                make_step: Callable[[DataFrame], Step], appended: tuple[str, ...] = (),
                options: dict[str, str] | None = None):
    zones, messages = _raw_inputs(spark, data_dir, options)
    view = _view(spark, name, make_step(zones), appended=appended, prepare=decode_batch).run(messages)
    return view, zones


TripView = Callable[[DataFrame, DataFrame], DataFrame]


def running_view(spark: SparkSession, root: str, view: TripView, zones: DataFrame) -> RunningView:
    """A view of ``(trips, zones)`` that aggregates, over all trips of a stream so far."""
    return RunningView(spark, root, lambda trips: view(trips, zones), _empty_trips(spark))


def _running_rows(spark: SparkSession, data_dir: str, name: str, view: TripView,
                  options: dict[str, str] | None = None, root: str | None = None) -> DataFrame:
    zones, trips = _inputs(spark, data_dir, options)
    running = running_view(spark, root or job_dir(spark, name), view, zones)
    _run(running.start(trips))
    return running.rows()


# Ingest ----------------------------------------------------------------------------------------------

def trip_stream_ingest(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                       root: str | None = None) -> DataFrame:
    """Ingest the whole trip topic into a stored trip table and return the table.

    Given the ``root`` of an earlier run, the job resumes from its checkpoint
    and stores only messages it has not stored before.
    """
    root = root or job_dir(spark, "trip_stream_ingest")
    table = f"{root}/trips"
    _run(start_trip_ingest(spark, table_path(data_dir, "trip_messages"), table, f"{root}/checkpoint",
                           options=options))
    return spark.read.schema(TRIP_SCHEMA).parquet(table)


def airport_pickups_backfill_follow(spark: SparkSession, data_dir: str, root: str | None = None,
                                    options: dict[str, str] | None = None) -> DataFrame:
    """Count airport pickups over the stored trip table while the topic is still being read into it.

    The count starts as soon as the table holds its first trips. It reads the
    table as a stream: those already stored first, then each later append.
    Given the ``root`` of an earlier run, both streams go on from their own
    checkpoints: only new messages are stored, and no trip is counted twice.
    """
    root = root or job_dir(spark, "airport_pickups_backfill_follow")
    table = f"{root}/trips"
    zones = scan_zone_parquet(spark, table_path(data_dir, "taxi_zone"))
    counts = running_view(spark, f"{root}/count", views.total_airport_pickups, zones)
    ingest = start_trip_ingest(spark, table_path(data_dir, "trip_messages"), table, f"{root}/ingest", options=options)
    while ingest.isActive and not folder_names(spark, f"{table}/_spark_metadata"):
        time.sleep(0.1)
    if folder_names(spark, f"{table}/_spark_metadata"):
        follow = counts.start(stored_trip_stream(spark, table), {"processingTime": "1 second"})
        _run(ingest)
        follow.processAllAvailable()
        follow.stop()
    _run(ingest)
    return counts.rows()


# Running airport counts and layers ------------------------------------------------------------------------

def stream_total_airport_pickups(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                                 root: str | None = None) -> DataFrame:
    """Given the ``root`` of an earlier run, this and the other running views go on from its checkpoint."""
    return _running_rows(spark, data_dir, "stream_total_airport_pickups", views.total_airport_pickups, options, root)


def stream_airport_pu(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None) -> DataFrame:
    root = job_dir(spark, "stream_airport_pu")
    zones, trips = _inputs(spark, data_dir, options)
    _run(start_airport_pu(trips, zones, f"{root}/pickups", f"{root}/checkpoint"))
    return spark.read.schema("tpep_pickup_datetime timestamp_ntz, pulocationid bigint").parquet(
        f"{root}/pickups")


def _airport_layers(spark: SparkSession, data_dir: str, name: str,
                    options: dict[str, str] | None = None) -> MaintainedView:
    view, _ = _maintained(spark, data_dir, name, M.airport_layers_step, appended=("pickups",),
                          options=options)
    return view


def airport_pickup_layers(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None) -> DataFrame:
    view = _airport_layers(spark, data_dir, "airport_pickup_layers", options)
    return M.read_airport_layers(view.store.read(), spark)


def stream_latest_airport_pickup(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                                 root: str | None = None) -> DataFrame:
    return _running_rows(spark, data_dir, "stream_latest_airport_pickup", views.latest_airport_pickup, options, root)


def stream_airport_pickups_1hr_before(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None) -> DataFrame:
    view = _airport_layers(spark, data_dir, "stream_airport_pickups_1hr_before", options)
    return M.read_airport_layers(view.store.read(), spark).select("cnt")


# Enrichment -------------------------------------------------------------------------------------------------

def stream_enrich_trips(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None) -> DataFrame:
    root = job_dir(spark, "stream_enrich_trips")
    zones, trips = _inputs(spark, data_dir, options)
    _run(start_enrich(trips, zones, f"{root}/enriched", f"{root}/checkpoint"))
    schema = views.enrich_trips_with_zones(_empty_trips(spark), zones).schema
    return spark.read.schema(schema).parquet(f"{root}/enriched")


# Views relative to the newest dropoff ---------------------------------------------------------------------

def _recent_view(spark: SparkSession, data_dir: str, name: str, options: dict[str, str] | None = None):
    zones, messages = _raw_inputs(spark, data_dir, options)
    view = _view(spark, name, M.recent_trips_step, prepare=decode_batch).run(messages)
    return view, zones


def stream_latest_1min_trip_data(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                                 as_of: dt.datetime | None = None) -> DataFrame:
    view, zones = _recent_view(spark, data_dir, "stream_latest_1min_trip_data", options)
    return M.read_latest_1min(view.state(), zones, as_of)


def stream_busiest_zones_1_min(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                               as_of: dt.datetime | None = None) -> DataFrame:
    view, zones = _recent_view(spark, data_dir, "stream_busiest_zones_1_min", options)
    return M.read_busiest_zones_1_min(view.state(), zones, as_of)


def stream_longest_trip_1_min(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                              as_of: dt.datetime | None = None) -> DataFrame:
    view, zones = _recent_view(spark, data_dir, "stream_longest_trip_1_min", options)
    return M.read_longest_trip_1_min(view.state(), zones, as_of)


def export_feed(board: DataFrame, target: str) -> DataFrame:
    """Replace the dashboard's JSON export with ``board`` and return what was written.

    A leaderboard has at most a handful of rows, so it is written as one file.
    """
    board.coalesce(1).write.mode("overwrite").json(target)
    return board.sparkSession.read.schema(board.schema).json(target)


def busiest_zones_feed(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                       target: str | None = None) -> DataFrame:
    """Refresh the export of the busiest zones at ``target``, by default a folder of this run."""
    view, zones = _recent_view(spark, data_dir, "busiest_zones_feed", options)
    board = M.read_busiest_zones_1_min(view.state(), zones)
    ranked = with_position(board, [F.desc("last_1_min_dropoff_cnt"), F.asc_nulls_first("dropoff_zone")],
                           "rank")
    return export_feed(ranked.select("rank", "dropoff_zone", "last_1_min_dropoff_cnt"),
                       target or f"{view.root}/feed")


def longest_trips_feed(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                       target: str | None = None) -> DataFrame:
    """Refresh the export of the longest trips at ``target``, by default a folder of this run."""
    view, zones = _recent_view(spark, data_dir, "longest_trips_feed", options)
    board = M.read_longest_trip_1_min(view.state(), zones)
    ranked = with_position(board, trip_order(), "rank")
    return export_feed(ranked.select("rank", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                                     "pickup_zone", "dropoff_zone", "trip_distance"),
                       target or f"{view.root}/feed")


# Views relative to the newest event of another kind --------------------------------------------------------

def stream_latest_dropoff_time(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None) -> DataFrame:
    zones, messages = _raw_inputs(spark, data_dir, options)
    view = _view(spark, "stream_latest_dropoff_time", M.latest_dropoff_step, prepare=decode_batch).run(messages)
    return M.read_latest_dropoff(view.state(), zones)


def stream_busiest_pickup_zones_17h(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None) -> DataFrame:
    zones, messages = _raw_inputs(spark, data_dir, options)
    view = _view(spark, "stream_busiest_pickup_zones_17h", M.pickup_span_step,
                 prepare=decode_batch).run(messages)
    return M.read_busiest_pickup_zones(view.state(), zones)


# All-time leaderboards ---------------------------------------------------------------------------------------

def stream_top_dropoff_zones_all_time(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                                      root: str | None = None) -> DataFrame:
    return _running_rows(spark, data_dir, "stream_top_dropoff_zones_all_time", views.top_dropoff_zones_all_time, options, root)


def stream_longest_trips_all_time(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None) -> DataFrame:
    view, _ = _maintained(spark, data_dir, "stream_longest_trips_all_time", M.longest_trips_step, options=options)
    return view.state()["top"].select(*M.LONGEST_COLUMNS)


# Zone pairs ---------------------------------------------------------------------------------------------------

def _pair_stats(spark: SparkSession, data_dir: str, name: str, options: dict[str, str] | None = None,
                root: str | None = None) -> DataFrame:
    """Running statistics of all zone pairs; views that compare pairs are computed from them on read, as averages can fall."""
    return _running_rows(spark, data_dir, name, views.zone_pair_stats, options, root)


def stream_zone_pair_trip_times(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                                root: str | None = None) -> DataFrame:
    stats = _pair_stats(spark, data_dir, "stream_zone_pair_trip_times", options, root)
    return stats.select("pickup_zone", "dropoff_zone", "avg_s", "min_s", "max_s")


def stream_slowest_zone_pair(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                             root: str | None = None) -> DataFrame:
    return slowest_pairs(_pair_stats(spark, data_dir, "stream_slowest_zone_pair", options, root))


def stream_slowest_zone_pair_count(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                                   root: str | None = None) -> DataFrame:
    return slowest_pairs(_pair_stats(spark, data_dir, "stream_slowest_zone_pair_count", options, root), with_count=True)


def stream_zone_pair_anomalies(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                               root: str | None = None) -> DataFrame:
    return anomalous_pairs(_pair_stats(spark, data_dir, "stream_zone_pair_anomalies", options, root))


# Per-minute fare windows -------------------------------------------------------------------------------------------

def stream_avg_fare_amt(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                        root: str | None = None) -> DataFrame:
    _, trips = _inputs(spark, data_dir, options)
    query, windows = start_fare_windows(spark, trips, root or job_dir(spark, "stream_avg_fare_amt"))
    _run(query)
    windows.compact()
    return current_fare_windows(windows)


def stream_fare_change_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Send every new version of a fare window to the append-only sink, one micro-batch for each broker hour of the topic.

    Returns all that the sink has been sent. Given the ``root`` of an earlier run, only later hours are added.
    """
    messages = read_messages(spark, table_path(data_dir, "trip_messages"))
    return deliver_hours(spark, messages, root or job_dir(spark, "stream_fare_change_log")).appended()


# Keyed demo target ----------------------------------------------------------------------------------------------------

def demo_append_sink(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                     root: str | None = None) -> DataFrame:
    """Forward every demo row to the append-only target, exactly once.

    The file sink creates the target when it is missing; given the ``root`` of
    an earlier run, the job resumes from its checkpoint.
    """
    root = root or job_dir(spark, "demo_append_sink")
    rows = demo_stream(spark, table_path(data_dir, "demo_test"), options).select(
        "seq_id", "user_id", "user_name")
    _run(start_append(rows, f"{root}/target", f"{root}/checkpoint"))
    return spark.read.schema(rows.schema).parquet(f"{root}/target")


def stream_demo_latest_by_key(spark: SparkSession, data_dir: str, options: dict[str, str] | None = None,
                              root: str | None = None) -> DataFrame:
    """Append the demo table's inserts to the keyed target as they arrive, then compact it to the newest row of each key.

    Given the ``root`` of an earlier run, the job goes on from its checkpoint.
    """
    root = root or job_dir(spark, "stream_demo_latest_by_key")
    target = KeyedTarget(spark, f"{root}/target", "row_seq bigint, seq_id int, user_id int, user_name string", ["seq_id"], "row_seq")
    _run(each_batch(demo_stream(spark, table_path(data_dir, "demo_test"), options), target.append, f"{root}/checkpoint"))
    target.compact()
    return target.read().select("seq_id", "user_id", "user_name")


# Rebuild after a zone reload ----------------------------------------------------------------------------------------------

# Views that aggregate all trips, and those that also withdraw rows: how to build the step, and the main part of its state.
RUNNING_VIEWS: dict[str, TripView] = {
    "total_airport_pickups": views.total_airport_pickups,
    "latest_airport_pickup": views.latest_airport_pickup,
    "zone_pair_trip_times": views.zone_pair_stats,
    "top_dropoff_zones_all_time": views.top_dropoff_zones_all_time,
}
WITHDRAWING_VIEWS: dict[str, tuple[Callable[[DataFrame], Step], str]] = {
    "longest_trips_all_time": (M.longest_trips_step, "top"),
    "airport_layers": (M.airport_layers_step, "recent"),
    "recent_trips": (lambda _z: M.recent_trips_step, "trips"),
    "latest_dropoff": (lambda _z: M.latest_dropoff_step, "rows"),
    "busiest_pickup_zones_17h": (lambda _z: M.pickup_span_step, "counts"),
}
GROWING_TABLES: dict[str, tuple[Callable[..., StreamingQuery], TripView]] = {
    "enrich_trips_with_zones": (start_enrich, views.enrich_trips_with_zones),
    "airport_pu": (start_airport_pu, views.airport_pu),
}


@dataclass
class Rebuild:
    """A view that is being rebuilt: its stream, and how to read its rows and its version once that has ended."""

    query: StreamingQuery
    rows: Callable[[], DataFrame]
    version: Callable[[], int | None] = lambda: None


def start_rebuild(spark: SparkSession, trips_table: str, zones: DataFrame, root: str) -> dict[str, Rebuild]:
    """Start to rebuild every trip view from the stored trip table, all at once, each under a fresh checkpoint."""
    started = {}
    for name, view in RUNNING_VIEWS.items():
        running = running_view(spark, f"{root}/{name}", view, zones)
        started[name] = Rebuild(running.start(stored_trip_stream(spark, trips_table)), running.rows, running.store.latest_version)
    for name, (make_step, main) in WITHDRAWING_VIEWS.items():
        appended = ("pickups",) if name == "airport_layers" else ()
        kept = MaintainedView(spark, f"{root}/{name}", make_step(zones), _empty_trips(spark), appended)
        started[name] = Rebuild(kept.start(stored_trip_stream(spark, trips_table)),
                                lambda kept=kept, main=main: kept.state()[main], kept.store.latest_version)
    query, windows = start_fare_windows(spark, stored_trip_stream(spark, trips_table), f"{root}/avg_fare_amt")
    started["avg_fare_amt"] = Rebuild(query, lambda: current_fare_windows(windows), windows.log.latest_version)
    for name, (start, view) in GROWING_TABLES.items():
        target, schema = f"{root}/{name}/rows", view(_empty_trips(spark), zones).schema
        started[name] = Rebuild(start(stored_trip_stream(spark, trips_table), zones, target, f"{root}/{name}/checkpoint"),
                                lambda target=target, schema=schema: spark.read.schema(schema).parquet(target))
    return started


def zone_reload_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the zone dimension, then rebuild every maintained trip view over the stored trips.

    Returns one row per rebuilt view: its name, the committed version it now
    serves (null for tables that only grow) and the number of rows in its main
    state part or table.
    """
    root = job_dir(spark, "zone_reload_rebuild")
    zones = load_zone_dimension(spark, table_path(data_dir, "taxi_zone"), f"{root}/taxi_zone")
    table = f"{root}/trips"
    _run(start_trip_ingest(spark, table_path(data_dir, "trip_messages"), table, f"{root}/ingest"))
    started = start_rebuild(spark, table, zones, f"{root}/views")
    for rebuild in started.values():
        _run(rebuild.query)
    summaries = [rebuild.rows().agg(F.count(F.lit(1)).alias("state_rows")).select(
        F.lit(name).alias("view"), F.lit(rebuild.version()).cast("long").alias("version"), "state_rows") for name, rebuild in started.items()]
    return reduce(DataFrame.unionByName, summaries)
