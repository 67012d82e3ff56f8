"""Batch views over the odd tables (nulls, repeats, dirty zones) match their reference SQL."""

import pytest

from cabstream.plans import jobs
from cabstream.plans import reference_sql as sql
from compare import duck, same_rows

BATCH_VIEWS = {
    "zone_dimension_load": (jobs.zone_dimension_load, sql.ZONE_DIMENSION),
    "airport_zones": (jobs.airport_zones, sql.AIRPORT_ZONES),
    "scan_trip_parquet": (jobs.scan_trip_parquet, sql.SCAN_TRIP_PARQUET),
    "rebase_trip_times": (jobs.rebase_trip_times_job, sql.REBASE_TRIP_TIMES),
    "decode_trip_messages": (jobs.decode_trip_messages, sql.DECODE_TRIP_MESSAGES),
    "trip_message_rejects": (jobs.trip_message_rejects, sql.TRIP_MESSAGE_REJECTS),
    "ingested_trip_count": (jobs.ingested_trip_count, sql.INGESTED_TRIP_COUNT),
    "demo_latest_by_key": (jobs.demo_latest_by_key, sql.DEMO_LATEST_BY_KEY),
    "latest_1min_trip_data": (jobs.latest_1min_trip_data, sql.LATEST_1MIN_TRIP_DATA),
    "recent_dropoffs_raw": (jobs.recent_dropoffs_raw, sql.RECENT_DROPOFFS_RAW),
    "recent_trips_latest_first": (jobs.recent_trips_latest_first, sql.RECENT_TRIPS_LATEST_FIRST),
    "airport_pickup_trips": (jobs.airport_pickup_trips, sql.AIRPORT_PICKUP_TRIPS),
    "total_airport_pickups": (jobs.total_airport_pickups, sql.TOTAL_AIRPORT_PICKUPS),
    "airport_pu": (jobs.airport_pu, sql.AIRPORT_PU),
    "latest_airport_pickup": (jobs.latest_airport_pickup, sql.LATEST_AIRPORT_PICKUP),
    "airport_pickups_1hr_before": (jobs.airport_pickups_1hr_before, sql.AIRPORT_PICKUPS_1HR_BEFORE),
    "enrich_trips_with_zones": (jobs.enrich_trips_with_zones, sql.ENRICH_TRIPS_WITH_ZONES),
    "busiest_zones_1_min": (jobs.busiest_zones_1_min, sql.BUSIEST_ZONES_1_MIN),
    "longest_trip_1_min": (jobs.longest_trip_1_min, sql.LONGEST_TRIP_1_MIN),
    "top_dropoff_zones_all_time": (jobs.top_dropoff_zones_all_time, sql.TOP_DROPOFF_ZONES_ALL_TIME),
    "longest_trips_all_time": (jobs.longest_trips_all_time, sql.LONGEST_TRIPS_ALL_TIME),
    "avg_fare_amt": (jobs.avg_fare_amt, sql.AVG_FARE_AMT),
    "avg_fare_per_hour": (jobs.avg_fare_per_hour, sql.AVG_FARE_PER_HOUR),
    "avg_fare_windows_by_rides": (jobs.avg_fare_windows_by_rides, sql.AVG_FARE_WINDOWS_BY_RIDES),
    "latest_dropoff_time": (jobs.latest_dropoff_time, sql.LATEST_DROPOFF_TIME),
    "busiest_pickup_zones_17h": (jobs.busiest_pickup_zones_17h, sql.BUSIEST_PICKUP_ZONES_17H),
    "zone_pair_trip_times": (jobs.zone_pair_trip_times, sql.ZONE_PAIR_TRIP_TIMES),
    "slowest_zone_pair": (jobs.slowest_zone_pair, sql.SLOWEST_ZONE_PAIR),
    "slowest_zone_pair_count": (jobs.slowest_zone_pair_count, sql.SLOWEST_ZONE_PAIR_COUNT),
    "zone_pair_anomalies": (jobs.zone_pair_anomalies, sql.ZONE_PAIR_ANOMALIES),
    "avg_fare_change_log": (jobs.avg_fare_change_log, sql.AVG_FARE_CHANGE_LOG),
    "avg_fare_sink_table": (jobs.avg_fare_sink_table, sql.AVG_FARE_SINK_TABLE),
    "avg_fare_sink_extremes": (jobs.avg_fare_sink_extremes, sql.AVG_FARE_SINK_EXTREMES),
    "daily_zone_revenue": (jobs.daily_zone_revenue, sql.DAILY_ZONE_REVENUE),
    "hourly_zone_pair_trip_times": (jobs.hourly_zone_pair_trip_times, sql.HOURLY_ZONE_PAIR_TRIP_TIMES),
    "zone_pair_anomaly_trips": (jobs.zone_pair_anomaly_trips, sql.ZONE_PAIR_ANOMALY_TRIPS),
    "hourly_zone_cab_balance": (jobs.hourly_zone_cab_balance, sql.HOURLY_ZONE_CAB_BALANCE),
    "hourly_fleet_occupancy": (jobs.hourly_fleet_occupancy, sql.HOURLY_FLEET_OCCUPANCY),
    "trip_file_screening": (jobs.trip_file_screening, sql.TRIP_FILE_SCREENING),
}


@pytest.mark.parametrize("name", sorted(BATCH_VIEWS))
def test_batch_view_on_odd_tables(spark, data_root, name):
    job, reference = BATCH_VIEWS[name]
    data_dir = f"{data_root}/odd"
    result = job(spark, data_dir)
    cols, expected = duck(data_dir, reference)
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    ok, why = same_rows(result.collect(), expected)
    assert ok, why


def test_airport_counts_at_smallest_scale(spark, data_root):
    rows = jobs.total_airport_pickups(spark, f"{data_root}/sf0.001").collect()
    cols, expected = duck(f"{data_root}/sf0.001", sql.TOTAL_AIRPORT_PICKUPS)
    assert same_rows(rows, expected)[0]


def test_broker_hours_are_utc_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    from cabstream.plans.views import utc_hour
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = spark.range(1).select(
            F.unix_seconds(utc_hour(F.timestamp_seconds(F.lit(1743597296)))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == 1743595200
