"""Zone file and trip file sources: exact strings, lower-case names, the trip schema."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from cabstream.schemas import TRIP_NAMES, TRIP_SCHEMA
from cabstream.sources.trips import normalize_trips, rebase_trip_times, scan_trip_parquet
from cabstream.sources.zones import load_zone_dimension, scan_zone_csv, scan_zone_parquet


def test_zone_csv_round_trip_keeps_na_strings(spark, data_root, scratch):
    zones = scan_zone_parquet(spark, f"{data_root}/odd/taxi_zone.parquet")
    path = f"{scratch}/zones_csv"
    (zones.select(F.col("location_id").alias("LocationID"), F.col("borough").alias("Borough"),
                  F.col("zone").alias("Zone"), "service_zone")
     .coalesce(1).write.option("header", True).option("lineSep", "\r\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", True).csv(path))
    back = scan_zone_csv(spark, path)
    assert back.where(F.col("service_zone") == "N/A").count() == zones.where(F.col("service_zone") == "N/A").count()
    assert back.where(F.col("borough") == "NA").count() == zones.where(F.col("borough") == "NA").count()
    assert back.exceptAll(zones).count() == 0 and zones.exceptAll(back).count() == 0


def test_zone_load_replaces_the_table(spark, data_root, scratch):
    target = f"{scratch}/zone_dim"
    first = load_zone_dimension(spark, f"{data_root}/odd/taxi_zone.parquet", target).count()
    second = load_zone_dimension(spark, f"{data_root}/odd/taxi_zone.parquet", target)
    assert second.count() == first == 265
    assert second.columns == ["location_id", "borough", "zone", "service_zone"]


def test_normalize_matches_names_ignoring_case_and_rounds(spark):
    # Made-up trip rows for the test: odd case in names, an extra column, a missing column.
    raw = spark.createDataFrame(
        [(2, dt.datetime(2025, 3, 1, 8, 0), dt.datetime(2025, 3, 1, 7, 59), 1.00005, -2.5, 0.1, 9.9)],
        "VENDORID long, Tpep_Pickup_Datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "trip_distance double, fare_amount double, Airport_fee double, cbd_congestion_fee double")
    out = normalize_trips(raw)
    assert out.schema == TRIP_SCHEMA
    row = out.first()
    assert row.vendorid == 2 and row.trip_distance == decimal.Decimal("1.0001")
    assert row.fare_amount == decimal.Decimal("-2.5000") and row.airport_fee == decimal.Decimal("0.1000")
    assert row.passenger_count is None
    shifted = rebase_trip_times(out, "2025-04-02 12:00:00").first()
    assert shifted.tpep_dropoff_datetime == dt.datetime(2025, 4, 2, 12, 0)
    assert shifted.tpep_pickup_datetime == dt.datetime(2025, 4, 2, 12, 1)


def test_files_of_different_layouts_load_together(spark, scratch):
    folder = f"{scratch}/mixed_layouts"
    for kind, fare in (("int", "1.5D AS fare_amount"), ("bigint", "'Y' AS store_and_fwd_flag")):
        spark.range(3).selectExpr(f"CAST(id AS {kind}) AS VendorID", fare).write.mode("append").parquet(folder)
    trips = scan_trip_parquet(spark, folder)
    assert trips.schema.names == TRIP_NAMES
    assert sorted(r.vendorid for r in trips.collect()) == [0, 0, 1, 1, 2, 2]
    assert trips.where("fare_amount = 1.5").count() == trips.where("store_and_fwd_flag = 'Y'").count() == 3
