"""Reports on trips made up for the test, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from cabstream.plans import jobs, reports
from cabstream.schemas import DROPOFF, PICKUP, TRIP_SCHEMA

ZONES = "location_id int, zone string"


def at(text):
    return dt.datetime.fromisoformat(f"2025-03-{text}")


def trips(spark, *rows):
    """Trips of (pickup, dropoff, pickup zone id, dropoff zone id)."""
    given = spark.createDataFrame([(*r, *[None] * (4 - len(r))) for r in rows],
                                  f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, pulocationid bigint, dolocationid bigint")
    return given.select(*(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA))


def test_occupancy_carries_long_trips_and_frees_a_cab_before_the_next(spark):
    rows = [(at("01 10:30"), at("01 13:00")),  # lasts beyond two hours
            (at("01 10:45"), at("01 11:00")), (at("01 12:00"), at("01 12:30")), (at("01 12:30"), at("01 12:45")),
            (at("01 12:10"), at("01 12:10")), (at("01 12:20"), at("01 12:10")), (at("01 12:00"), None), (None, at("01 12:00"))]
    found = reports.hourly_fleet_occupancy(trips(spark, *rows)).orderBy("hour_start").collect()
    assert [tuple(r) for r in found] == [(at("01 10:00"), 2, at("01 10:45"), 0.75), (at("01 12:00"), 2, at("01 12:00"), 1.75)]


def test_an_hour_may_be_fullest_at_its_start(spark):
    rows = [(at("01 10:30"), at("01 11:10")), (at("01 10:40"), at("01 11:10")), (at("01 11:30"), at("01 11:31"))]
    found = reports.hourly_fleet_occupancy(trips(spark, *rows)).where(F.hour("hour_start") == 11).first()
    assert (found.peak_occupied, found.peak_time) == (2, at("01 11:00"))


def test_balance_merges_equal_names_and_starts_anew_each_day(spark):
    zones = spark.createDataFrame([(1, "North"), (2, "North"), (3, None)], ZONES)
    rows = [(at("01 22:10"), at("01 23:50"), 1, 3), (at("01 23:10"), at("02 00:05"), 3, 2), (at("01 22:30"), None, 99, 1), (None, at("01 22:40"), 1, 2)]
    found = reports.hourly_zone_cab_balance(trips(spark, *rows), zones).collect()
    assert {(r.zone, r.hour_start): tuple(r)[2:] for r in found} == {
        ("North", at("01 22:00")): (1, 1, 0, 0), (None, at("01 23:00")): (1, 1, 0, 0), ("North", at("02 00:00")): (0, 1, 1, 1)}


def test_sound_and_faulty_trips_land_in_tables_of_their_own(spark, data_root, scratch):
    target = f"{scratch}/screened"
    rows = jobs.trip_file_screening(spark, f"{data_root}/odd", target)
    sound, faulty = (spark.read.parquet(f"{target}/table={name}") for name in ("trips", "quarantine"))
    assert sound.count() + faulty.count() == rows.count() == jobs.scan_trip_parquet(spark, f"{data_root}/odd").count()
    assert sound.where(F.size("problems") != 0).isEmpty() and faulty.where(F.size("problems") == 0).isEmpty()


def test_reports_of_no_trips_are_empty(spark):
    none, zones = trips(spark, (None, None)).where("false"), spark.createDataFrame([(1, "North")], ZONES)
    assert reports.hourly_fleet_occupancy(none).isEmpty()
    for report in (reports.daily_zone_revenue, reports.hourly_zone_pair_trip_times, reports.zone_pair_anomaly_trips,
                   reports.hourly_zone_cab_balance, reports.screen_trips):
        assert report(none, zones).isEmpty()
