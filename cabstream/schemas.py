"""Column names and Spark types of the trip, zone, message and demo tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Exact money and measure type: a bare numeric would round 12.5 to 13.
MEASURE = T.DecimalType(18, 4)

# The 19 trip columns in their canonical order, as (lower-case name, type).
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("vendorid", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", MEASURE),
    ("trip_distance", MEASURE),
    ("ratecodeid", MEASURE),
    ("store_and_fwd_flag", T.StringType()),
    ("pulocationid", T.LongType()),
    ("dolocationid", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", MEASURE),
    ("extra", MEASURE),
    ("mta_tax", MEASURE),
    ("tip_amount", MEASURE),
    ("tolls_amount", MEASURE),
    ("improvement_surcharge", MEASURE),
    ("total_amount", MEASURE),
    ("congestion_surcharge", MEASURE),
    ("airport_fee", MEASURE),
]

TRIP_NAMES = [name for name, _ in TRIP_COLUMNS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Header of the zone file as delivered.
ZONE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# Records of the trip topic, as a Kafka source or its file stand-in returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

DEMO_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType(), True),
        T.StructField("seq_id", T.IntegerType(), True),
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("user_name", T.StringType(), True),
    ]
)
