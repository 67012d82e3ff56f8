"""Maintained views over a stream equal their stated results for any batch cuts.

The trip topic of the odd tables is split into one file per broker hour and
read one file per micro-batch, so each view is maintained over six batches.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabstream.plans import reference_sql as sql
from cabstream.plans import views
from cabstream.schemas import TRIP_NAMES
from cabstream.sources.messages import read_messages
from cabstream.sources.zones import scan_zone_parquet
from cabstream.streaming import fares
from cabstream.streaming import jobs as streams
from cabstream.streaming import maintained as M
from cabstream.streaming.snapshots import SnapshotStore
from compare import duck, same_rows

ONE_BATCH_PER_FILE = {"maxFilesPerTrigger": "1"}


def _write_split(df, target, cuts):
    for cut in cuts:
        df.where(cut).coalesce(1).write.mode("append").parquet(target)


@pytest.fixture(scope="module")
def hourly(spark, data_root, scratch):
    """A data folder whose trip topic and demo table arrive as several files."""
    odd = f"{data_root}/odd"
    out = f"{scratch}/hourly"
    spark.read.parquet(f"{odd}/taxi_zone.parquet").write.parquet(f"{out}/taxi_zone.parquet")
    messages = spark.read.parquet(f"{odd}/trip_messages.parquet")
    hours = [r[0] for r in messages.select(F.date_trunc("hour", "timestamp").alias("h"))
             .distinct().orderBy("h").collect()]
    hour = F.date_trunc("hour", "timestamp")
    _write_split(messages, f"{out}/trip_messages.parquet", [hour == F.lit(h) for h in hours])
    demo = spark.read.parquet(f"{odd}/demo_test.parquet")
    bounds = demo.agg(F.min("row_seq"), F.max("row_seq")).first()
    step = (bounds[1] - bounds[0]) // 4 + 1
    _write_split(demo, f"{out}/demo_test.parquet",
                 [F.col("row_seq").between(bounds[0] + i * step, bounds[0] + (i + 1) * step - 1)
                  for i in range(4)])
    return out


STREAM_VIEWS = {
    "stream_zone_pair_trip_times": (streams.stream_zone_pair_trip_times, sql.STREAM_ZONE_PAIR_TRIP_TIMES),
    "stream_slowest_zone_pair_count": (streams.stream_slowest_zone_pair_count,
                                       sql.STREAM_SLOWEST_ZONE_PAIR_COUNT),
    "stream_zone_pair_anomalies": (streams.stream_zone_pair_anomalies, sql.STREAM_ZONE_PAIR_ANOMALIES),
    "stream_total_airport_pickups": (streams.stream_total_airport_pickups, sql.STREAM_TOTAL_AIRPORT_PICKUPS),
    "airport_pickup_layers": (streams.airport_pickup_layers, sql.AIRPORT_PICKUP_LAYERS),
    "stream_airport_pu": (streams.stream_airport_pu, sql.STREAM_AIRPORT_PU),
    "stream_latest_1min_trip_data": (streams.stream_latest_1min_trip_data, sql.STREAM_LATEST_1MIN_TRIP_DATA),
    "stream_busiest_zones_1_min": (streams.stream_busiest_zones_1_min, sql.STREAM_BUSIEST_ZONES_1_MIN),
    "stream_longest_trip_1_min": (streams.stream_longest_trip_1_min, sql.STREAM_LONGEST_TRIP_1_MIN),
    "longest_trips_feed": (streams.longest_trips_feed, sql.LONGEST_TRIPS_FEED),
    "stream_latest_dropoff_time": (streams.stream_latest_dropoff_time, sql.STREAM_LATEST_DROPOFF_TIME),
    "stream_busiest_pickup_zones_17h": (streams.stream_busiest_pickup_zones_17h,
                                        sql.STREAM_BUSIEST_PICKUP_ZONES_17H),
    "stream_top_dropoff_zones_all_time": (streams.stream_top_dropoff_zones_all_time,
                                          sql.STREAM_TOP_DROPOFF_ZONES_ALL_TIME),
    "stream_longest_trips_all_time": (streams.stream_longest_trips_all_time,
                                      sql.STREAM_LONGEST_TRIPS_ALL_TIME),
    "stream_avg_fare_amt": (streams.stream_avg_fare_amt, sql.STREAM_AVG_FARE_AMT),
    "stream_enrich_trips": (streams.stream_enrich_trips, sql.STREAM_ENRICH_TRIPS),
    "stream_demo_latest_by_key": (streams.stream_demo_latest_by_key, sql.STREAM_DEMO_LATEST_BY_KEY),
}


@pytest.mark.parametrize("name", sorted(STREAM_VIEWS))
def test_stream_view_over_six_batches(spark, hourly, name):
    job, reference = STREAM_VIEWS[name]
    result = job(spark, hourly, ONE_BATCH_PER_FILE)
    cols, expected = duck(hourly, reference)
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    ok, why = same_rows(result.collect(), expected)
    assert ok, why


def test_recent_views_expire_without_input(spark, hourly):
    zones, trips = streams._inputs(spark, hourly, ONE_BATCH_PER_FILE)
    view = streams._view(spark, "expiry", M.recent_trips_step).run(trips)
    state = view.state()
    clock = M.recent_clock(state)
    assert M.read_latest_1min(state, zones).count() > 0
    later = clock + dt.timedelta(minutes=1, microseconds=1)
    assert M.read_latest_1min(state, zones, later).count() == 0
    assert M.read_busiest_zones_1_min(state, zones, later).count() == 0
    assert M.read_longest_trip_1_min(state, zones, clock + dt.timedelta(minutes=6)).count() == 0


def test_replayed_batch_changes_nothing(spark, hourly):
    zones, trips = streams._inputs(spark, hourly)
    view = streams._view(spark, "replay", M.longest_trips_step(zones)).run(trips)
    before = view.state()["top"].collect()
    batch = streams.decode_trip_messages(read_messages(spark, f"{hourly}/trip_messages.parquet"), keep=())
    version = view.store.latest_version()
    view.store.commit(version, view.step(view.store.read(before=version), batch, version))
    after = view.state()["top"].collect()
    assert sorted(map(repr, before)) == sorted(map(repr, after))


RUNNING = ["stream_total_airport_pickups", "stream_latest_airport_pickup", "stream_top_dropoff_zones_all_time",
           "stream_zone_pair_trip_times", "stream_slowest_zone_pair", "stream_avg_fare_amt", "stream_demo_latest_by_key"]


@pytest.mark.parametrize("name", RUNNING)
def test_running_views_go_on_after_a_restart(spark, hourly, scratch, name):
    """The first run sees a part of the topic and of the demo table; the second only what came since."""
    folder, job = f"{scratch}/restart-{name}", getattr(streams, name)
    spark.read.parquet(f"{hourly}/taxi_zone.parquet").write.parquet(f"{folder}/taxi_zone.parquet")
    messages, demo = (spark.read.parquet(f"{hourly}/{t}.parquet") for t in ("trip_messages", "demo_test"))
    early, first = F.hour("timestamp") < 14, F.col("row_seq") % 3 > 0
    _write_split(messages, f"{folder}/trip_messages.parquet", [early])
    _write_split(demo, f"{folder}/demo_test.parquet", [first])
    job(spark, folder, root=f"{folder}/job").collect()
    _write_split(messages, f"{folder}/trip_messages.parquet", [~early])
    _write_split(demo, f"{folder}/demo_test.parquet", [~first])
    ok, why = same_rows(job(spark, folder, root=f"{folder}/job").collect(), duck(hourly, getattr(sql, name.upper()))[1])
    assert ok, why


def test_views_of_a_topic_without_trips(spark, hourly, scratch):
    folder = f"{scratch}/only_rejects"
    spark.read.parquet(f"{hourly}/taxi_zone.parquet").write.parquet(f"{folder}/taxi_zone.parquet")
    messages = spark.read.parquet(f"{hourly}/trip_messages.parquet").withColumn("value", F.lit(b"none"))
    messages.write.parquet(f"{folder}/trip_messages.parquet")
    assert [tuple(r) for r in streams.stream_latest_airport_pickup(spark, folder).collect()] == [(None,)]
    assert streams.stream_zone_pair_trip_times(spark, folder).count() == 0
    unread = streams.running_view(spark, f"{folder}/unread", views.latest_airport_pickup, scan_zone_parquet(spark, f"{folder}/taxi_zone.parquet"))
    assert [tuple(r) for r in unread.rows().collect()] == [(None,)]


def test_airport_layers_store_their_pickups(spark, hourly):
    view = streams._airport_layers(spark, hourly, "layers", ONE_BATCH_PER_FILE)
    pickups = view.store.appended_rows("pickups", "tpep_pickup_datetime timestamp_ntz, pulocationid bigint")
    layers = M.read_airport_layers(view.store.read()).first()
    assert pickups.count() == layers.airport_pickups and view.state()["last_hour"].first().cnt == layers.cnt > 0


def test_ingest_resumes_without_loss_or_repeats(spark, hourly, scratch):
    target_dir = f"{scratch}/resume"
    spark.read.parquet(f"{hourly}/taxi_zone.parquet").write.parquet(f"{target_dir}/taxi_zone.parquet")
    messages = spark.read.parquet(f"{hourly}/trip_messages.parquet")
    hour = F.hour("timestamp")
    _write_split(messages, f"{target_dir}/trip_messages.parquet", [hour < 14, (hour >= 14) & (hour < 15)])
    root = f"{scratch}/resume_job"
    first = streams.trip_stream_ingest(spark, target_dir, ONE_BATCH_PER_FILE, root=root).count()
    _write_split(messages, f"{target_dir}/trip_messages.parquet", [hour >= 15])
    stored = streams.trip_stream_ingest(spark, target_dir, ONE_BATCH_PER_FILE, root=root)
    expected = streams.decode_trip_messages(messages, keep=()).select(*TRIP_NAMES)
    assert 0 < first < stored.count()
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_demo_sink_appends_each_row_once(spark, hourly, data_root):
    root_run = streams.demo_append_sink(spark, hourly, ONE_BATCH_PER_FILE)
    expected = spark.read.parquet(f"{data_root}/odd/demo_test.parquet").select("seq_id", "user_id", "user_name")
    assert root_run.exceptAll(expected).count() == 0 and expected.exceptAll(root_run).count() == 0


class Stopped(Exception):
    """Stands for a job that is killed."""


def test_fare_changes_survive_a_stop_within_an_hour(spark, hourly, scratch, monkeypatch):
    messages, root = read_messages(spark, f"{hourly}/trip_messages.parquet"), f"{scratch}/fare_changes"
    _, expected = duck(hourly, sql.STREAM_FARE_CHANGE_LOG)
    first = fares.deliver_hours(spark, messages.where(F.hour("timestamp") < 14), root).appended().count()
    assert 0 < first < len(expected)

    # The next hour's messages are handed over, but the sink never gets its changes.
    with monkeypatch.context() as patch:
        real, calls = fares.each_batch, []

        def stop_later(*args):
            calls.append(args)
            if len(calls) == 2:
                raise Stopped
            return real(*args)

        patch.setattr(fares, "each_batch", stop_later)
        with pytest.raises(Stopped):
            fares.deliver_hours(spark, messages, root)
    for _ in range(2):
        ok, why = same_rows(fares.deliver_hours(spark, messages, root).appended().collect(), expected)
        assert ok, why


def test_a_version_stays_readable_while_later_ones_are_committed(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/held_store")
    store.commit(0, {"n": spark.range(1)})
    held = store.read()["n"]
    for version in (1, 999, 1000, 1001):
        store.commit(version, {"n": spark.range(version + 1)})
    assert held.count() == 1 and store.latest_version() == 1001
    assert [store.read(before=v)["n"].count() for v in (1002, 1001, 1000, 999, 1)] == [1002, 1001, 1000, 2, 1]
    assert store.read(before=0) is None
    assert list(store.versions_after(1)) == [999, 1000, 1001] and list(store.versions_after(999)) == [1000, 1001]


def test_airport_count_follows_later_messages(spark, hourly, scratch):
    target_dir = f"{scratch}/follow"
    spark.read.parquet(f"{hourly}/taxi_zone.parquet").write.parquet(f"{target_dir}/taxi_zone.parquet")
    messages = spark.read.parquet(f"{hourly}/trip_messages.parquet")
    early = F.hour("timestamp") < 14
    root = f"{scratch}/follow_job"
    _write_split(messages, f"{target_dir}/trip_messages.parquet", [early])
    first = streams.airport_pickups_backfill_follow(spark, target_dir, root=root, options=ONE_BATCH_PER_FILE).agg(F.sum("cnt")).first()[0]
    _write_split(messages, f"{target_dir}/trip_messages.parquet", [~early])
    counts = streams.airport_pickups_backfill_follow(spark, target_dir, root=root)
    _, expected = duck(hourly, sql.AIRPORT_PICKUPS_BACKFILL_FOLLOW)
    ok, why = same_rows(counts.collect(), expected)
    assert ok, why
    assert first < counts.agg(F.sum("cnt")).first()[0]


def test_airport_count_starts_while_ingest_goes_on(spark, hourly, scratch, monkeypatch):
    """When the count starts, the table holds some trips and ingest is still running."""
    seen, real = [], streams.stored_trip_stream

    def observed(spark, table):
        stored = spark.read.parquet(table).count()
        seen.append((stored, [q.isActive for q in spark.streams.active]))
        return real(spark, table)

    monkeypatch.setattr(streams, "stored_trip_stream", observed)
    root = f"{scratch}/follow_running"
    counts = streams.airport_pickups_backfill_follow(spark, hourly, root=root, options=ONE_BATCH_PER_FILE)
    ok, why = same_rows(counts.collect(), duck(hourly, sql.AIRPORT_PICKUPS_BACKFILL_FOLLOW)[1])
    assert ok, why
    stored, active = seen[0]
    assert 0 < stored < spark.read.parquet(f"{root}/trips").count() and active == [True]


def test_fare_windows_of_a_topic_without_trips(spark, hourly, scratch):
    folder = f"{scratch}/no_trips"
    spark.read.parquet(f"{hourly}/taxi_zone.parquet").write.parquet(f"{folder}/taxi_zone.parquet")
    spark.read.parquet(f"{hourly}/trip_messages.parquet").withColumn("value", F.lit(b"none")).write.parquet(
        f"{folder}/trip_messages.parquet")
    assert streams.stream_avg_fare_amt(spark, folder).count() == 0


def test_zone_reload_rebuilds_fares_and_growing_tables(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    rows = {r.view: r.state_rows for r in streams.zone_reload_rebuild(spark, odd).collect()}
    assert rows["enrich_trips_with_zones"] == streams.stream_enrich_trips(spark, odd).count() > 0
    assert rows["airport_pu"] == streams.stream_airport_pu(spark, odd).count()
    assert rows["avg_fare_amt"] == streams.stream_avg_fare_amt(spark, odd).count() > 0


def test_rebuilt_enriched_trips_have_the_new_zone_names(spark, data_root, scratch):
    odd, root = f"{data_root}/odd", f"{scratch}/renamed"
    streams.trip_stream_ingest(spark, odd, root=root)
    zones = scan_zone_parquet(spark, f"{odd}/taxi_zone.parquet").withColumn("zone", F.concat(F.lit("new "), "zone"))
    rebuilt = streams.start_rebuild(spark, f"{root}/trips", zones, f"{root}/views")
    for view in rebuilt.values():
        view.query.awaitTermination()
    names = rebuilt["enrich_trips_with_zones"].rows().select("pickup_zone").distinct()
    assert {r[0][:4] for r in names.where("pickup_zone is not null").collect()} == {"new "}
