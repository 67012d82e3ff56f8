"""Loads through the topic: nothing lost, nothing twice, and what JSON can't say becomes null."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabstream.plans import reference_sql as sql
from cabstream.plans import views
from cabstream.schemas import TRIP_NAMES
from cabstream.sources.messages import decode_trip_messages, encode_trip_json
from cabstream.streaming import loads
from compare import duck, same_rows


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["historical_trip_load", "replay_free_trip_table", "live_trip_time_alerts"])
def test_jobs_equal_their_reference(spark, data_root, name):
    found = getattr(loads, name)(spark, f"{data_root}/odd")
    cols, expected = duck(f"{data_root}/odd", getattr(sql, name.upper()))
    assert [c.lower() for c in found.columns] == [c.lower() for c in cols]
    ok, why = same_rows(found.collect(), expected)
    assert ok, why


def made_up_trips(spark):
    """Trips made up for the test, with numbers that JSON lacks."""
    at = dt.datetime(2025, 3, 1, 8, 0, 0, 123999)
    rows = [(1, at, float("nan"), 1.5), (2, at, float("inf"), -0.5), (2, None, float("-inf"), None)]
    return spark.createDataFrame(rows, "VendorID bigint, tpep_pickup_datetime timestamp_ntz, fare_amount double, trip_distance double")


def test_numbers_that_json_lacks_are_stored_as_null(spark, scratch):
    values = [r.value for r in encode_trip_json(made_up_trips(spark)).collect()]
    assert all('"fare_amount":null' in v for v in values)
    trips = loads.load_history(spark, made_up_trips(spark), f"{scratch}/no_numbers")
    assert trips.columns == TRIP_NAMES and trips.where("fare_amount IS NULL").count() == 3
    assert {r[0] for r in trips.select("tpep_pickup_datetime").collect()} == {dt.datetime(2025, 3, 1, 8, 0, 0, 123000), None}


def test_a_missing_trip_fails_the_load(spark, scratch):
    raw = made_up_trips(spark)
    with pytest.raises(RuntimeError, match="3 trips were published, but 2 are stored"):
        loads.load_history(spark, raw, f"{scratch}/one_missing", encode_trip_json(raw.limit(2)))


def start_topic(spark, data_root, folder):
    for table in ("taxi_zone", "trip_records"):
        spark.read.parquet(f"{data_root}/odd/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    messages = spark.read.parquet(f"{data_root}/odd/trip_messages.parquet")
    messages.where(F.hour("timestamp") < 15).write.parquet(f"{folder}/trip_messages.parquet")
    return messages


def test_messages_sent_again_change_nothing(spark, data_root, scratch):
    folder = f"{scratch}/sent_again"
    messages = start_topic(spark, data_root, folder)
    first = loads.replay_free_trip_table(spark, folder, root=f"{folder}/job").count()
    messages.withColumn("offset", F.col("offset") + 10_000_000).write.mode("append").parquet(f"{folder}/trip_messages.parquet")
    stored = loads.replay_free_trip_table(spark, folder, root=f"{folder}/job")
    expected = decode_trip_messages(messages.dropDuplicates(["value"]), keep=())
    assert 0 < first < stored.count() and same(stored, expected)


def test_alerts_keep_their_history_over_a_restart(spark, data_root, scratch):
    folder = f"{scratch}/alerts"
    messages = start_topic(spark, data_root, folder)
    first = loads.live_trip_time_alerts(spark, folder, root=f"{folder}/job").count()
    messages.where(F.hour("timestamp") >= 15).write.mode("append").parquet(f"{folder}/trip_messages.parquet")
    spark.read.parquet(f"{data_root}/odd/trip_records.parquet").limit(5).write.mode("append").parquet(f"{folder}/trip_records.parquet")
    found = loads.live_trip_time_alerts(spark, folder, root=f"{folder}/job").collect()
    ok, why = same_rows(found, duck(f"{data_root}/odd", sql.LIVE_TRIP_TIME_ALERTS)[1])
    assert ok, why
    assert first < len(found)


def test_zones_without_a_name_match_each_other(spark):
    at = dt.datetime(2025, 4, 2, 12, 0)
    zones = spark.createDataFrame([(1, None), (2, "Made-up Square")], "location_id int, zone string")
    trips = spark.createDataFrame([(0, i, a, b, at, at + dt.timedelta(seconds=s)) for i, (a, b, s) in enumerate(
        [(1, 2, 100), (1, 2, 99), (2, 1, 100), (3, 2, 100), (None, 2, 100)])],
        "partition int, offset bigint, pulocationid bigint, dolocationid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    history = spark.createDataFrame([(None, "Made-up Square", 10.0), ("Made-up Square", None, 0.0)], "pickup_zone string, dropoff_zone string, avg_s double")
    assert [r.offset for r in loads.trip_time_alerts(trips, zones, history).collect()] == [0]


def test_delays_have_exact_medians(spark, data_root):
    ok, why = same_rows(views.live_view_misses(spark.read.parquet(f"{data_root}/odd/trip_messages.parquet")).collect(),
                        duck(f"{data_root}/odd", sql.LIVE_VIEW_MISSES)[1])
    assert ok, why
    # Messages made up for the test: dropoffs so many milliseconds before each hour, and one without times.
    noon = 1_743_595_200_000
    delays = {0: [5, 1, 9], 1: [1, 2, 60_000, 70_000], 2: [None]}
    rows = [(dt.datetime.fromtimestamp(noon / 1000 + 3600 * h, dt.timezone.utc), (
        "{}" if d is None else f'{{"tpep_dropoff_datetime":{noon + 3_600_000 * h - d},"tpep_pickup_datetime":{noon + 3_600_000 * h - d - 240_000}}}'
    ).encode()) for h, ds in delays.items() for d in ds]
    found = views.live_view_misses(spark.createDataFrame(rows, "timestamp timestamp, value binary")).orderBy("hour_start").collect()
    assert [tuple(r)[1:] for r in found] == [(3, 0, 0, 0.005, 0.009), (4, 2, 2, 30.001, 70.0), (1, 1, 1, None, None)]
