"""Maintained state folded over random arrival orders and batch cuts equals the batch view.

Each example shuffles the decoded odd trips, cuts them into two to four
batches and folds the per-batch step of a maintained view over them through
a SnapshotStore, exactly as the streaming job does per micro-batch.
"""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabstream.plans import views
from cabstream.sources.messages import decode_trip_messages, read_messages
from cabstream.sources.zones import scan_zone_parquet
from cabstream.streaming import maintained as M
from cabstream.streaming.snapshots import SnapshotStore

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@pytest.fixture(scope="module")
def decoded(spark, data_root):
    trips = decode_trip_messages(read_messages(spark, f"{data_root}/odd/trip_messages.parquet"), keep=())
    return trips.withColumn("_r", F.rand(7)).persist()


@pytest.fixture(scope="module")
def zones(spark, data_root):
    return scan_zone_parquet(spark, f"{data_root}/odd/taxi_zone.parquet")


def _fold(spark, decoded, step, cuts, root):
    store = SnapshotStore(spark, root)
    edges = [0.0, *sorted(cuts), 1.0]
    for batch_id, (lo, hi) in enumerate(zip(edges, edges[1:])):
        batch = decoded.where((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r")
        store.commit(batch_id, step(store.read(before=batch_id), batch, batch_id))
    return store.read()


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


cut_points = st.lists(st.floats(min_value=0.01, max_value=0.99), min_size=1, max_size=3)


@SETTINGS
@given(cuts=cut_points)
def test_recent_views_for_any_cuts(spark, decoded, zones, scratch, cuts):
    state = _fold(spark, decoded, M.recent_trips_step, cuts, f"{scratch}/cuts-recent-{len(cuts)}-{hash(tuple(cuts))}")
    trips = decoded.drop("_r")
    as_of = trips.agg(F.max("tpep_dropoff_datetime")).first()[0]
    assert _same(M.read_latest_1min(state, zones), views.latest_1min_trip_data(trips, zones, as_of))
    assert _same(M.read_longest_trip_1_min(state, zones), views.longest_trip_1_min(trips, zones, as_of))
    later = as_of + dt.timedelta(seconds=30)
    assert _same(M.read_busiest_zones_1_min(state, zones, later), views.busiest_zones_1_min(trips, zones, later))


@SETTINGS
@given(cuts=cut_points)
def test_latest_event_views_for_any_cuts(spark, decoded, zones, scratch, cuts):
    tag = f"{len(cuts)}-{hash(tuple(cuts))}"
    trips = decoded.drop("_r")
    dropoff = _fold(spark, decoded, M.latest_dropoff_step, cuts, f"{scratch}/cuts-drop-{tag}")
    assert _same(M.read_latest_dropoff(dropoff, zones), views.latest_dropoff_time(trips, zones))
    pickups = _fold(spark, decoded, M.pickup_span_step, cuts, f"{scratch}/cuts-pick-{tag}")
    assert _same(M.read_busiest_pickup_zones(pickups, zones), views.busiest_pickup_zones_17h(trips, zones))
    layers = _fold(spark, decoded, M.airport_layers_step(zones), cuts, f"{scratch}/cuts-air-{tag}")
    got = M.read_airport_layers(layers).first()
    assert got.cnt == views.airport_pickups_1hr_before(trips, zones).first().cnt
    assert got.latest_pickup_time == views.latest_airport_pickup(trips, zones).first().latest_pickup_time
    assert got.airport_pickups == views.airport_pu(trips, zones).count()


@SETTINGS
@given(cuts=cut_points)
def test_longest_trips_for_any_cuts(spark, decoded, zones, scratch, cuts):
    top = _fold(spark, decoded, M.longest_trips_step(zones), cuts, f"{scratch}/cuts-top-{len(cuts)}-{hash(tuple(cuts))}")
    assert _same(top["top"], views.longest_trips_all_time(decoded.drop("_r"), zones))
