"""Decoding trip messages: one JSON object per payload, typed fields, rejects kept."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from cabstream.schemas import MESSAGE_SCHEMA, TRIP_NAMES
from cabstream.sources.messages import (
    decode_trip_messages, encode_trip_json, reject_trip_messages, split_trip_messages)

T0 = dt.datetime(2025, 4, 2, 12, 0, 0)
# Made-up payloads for the test, covering each decoding rule.
PAYLOADS = [
    b'{"VendorID":2,"tpep_pickup_datetime":1743595200000,"tpep_dropoff_datetime":1743595260500,'
    b'"trip_distance":1.23456,"PULocationID":132,"DOLocationID":1,"store_and_fwd_flag":"N","fare_amount":-5}',
    b'  {"vendorid":1,"pulocationid":7,"Fare_Amount":2.5}\n',
    b'{"VendorID":"2","PULocationID":1.5,"store_and_fwd_flag":"Y"}',
    b'{}',
    b'',
    b'{"VendorID":2,"tpep_pickup_datetime":17435952',
    b'[1,2]',
    b'{"VendorID":1}{"VendorID":2}',
    b'{"VendorID":3,"store_and_fwd_flag":"caf\xc3\xa9","extra":null}',
    b'{"VendorID":4, "bad":"\xff"}',
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(i % 8, i, T0, p) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_every_message_lands_in_exactly_one_side(messages):
    good, bad = split_trip_messages(messages)
    good_ids = {r.offset for r in good.select("offset").collect()}
    bad_ids = {r.offset for r in bad.select("offset").collect()}
    assert good_ids.isdisjoint(bad_ids)
    assert good_ids | bad_ids == set(range(len(PAYLOADS)))
    assert bad_ids == {4, 5, 6, 7}


def test_fields_convert_by_json_type(messages):
    rows = {r.offset: r for r in decode_trip_messages(messages).collect()}
    first = rows[0]
    assert first.vendorid == 2
    assert first.tpep_pickup_datetime == dt.datetime(2025, 4, 2, 12, 0, 0)
    assert first.tpep_dropoff_datetime == dt.datetime(2025, 4, 2, 12, 1, 0, 500000)
    assert first.trip_distance == decimal.Decimal("1.2346")
    assert first.fare_amount == decimal.Decimal("-5.0000")
    assert first.store_and_fwd_flag == "N"
    assert first.airport_fee is None
    # Keys match ignoring case.
    assert (rows[1].vendorid, rows[1].pulocationid, rows[1].fare_amount) == (1, 7, decimal.Decimal("2.5000"))
    # Wrong JSON types give null for that field only.
    assert rows[2].vendorid is None and rows[2].pulocationid is None and rows[2].store_and_fwd_flag == "Y"
    assert all(rows[3][c] is None for c in TRIP_NAMES)
    assert rows[8].store_and_fwd_flag == "café" and rows[8].extra is None
    assert rows[9].vendorid == 4


def test_numbers_and_strings_keep_their_json_type(spark):
    # Made-up payloads for the test.
    payloads = [b'{"VendorID":2.0,"fare_amount":"12.5","store_and_fwd_flag":7}',
                b'{"VendorID":1,"VendorID":3}', b'{"store_and_fwd_flag":{"a":1},"fare_amount":1e1}']
    messages = spark.createDataFrame([(0, i, T0, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)
    rows = {r.offset: r for r in decode_trip_messages(messages).collect()}
    assert (rows[0].vendorid, rows[0].fare_amount, rows[0].store_and_fwd_flag) == (2, None, None)
    assert rows[1].vendorid == 3
    assert (rows[2].store_and_fwd_flag, rows[2].fare_amount) == (None, decimal.Decimal(10))
    assert reject_trip_messages(messages).count() == 0


def test_rejects_keep_text_with_replacement(messages):
    bad = {r.offset: r.value for r in reject_trip_messages(messages).collect()}
    assert bad[4] == ""
    assert bad[6] == "[1,2]"


def test_encode_then_decode_round_trip(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/trip_records.parquet")
    from cabstream.sources.trips import normalize_trips
    encoded = encode_trip_json(raw).select(
        "partition", F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"))
    decoded = decode_trip_messages(encoded, keep=()).select(*TRIP_NAMES)
    expected = normalize_trips(raw)
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0
    assert encoded.select(F.max("partition")).first()[0] <= 7


def test_repeated_keys_below_an_unknown_one_spoil_nothing(spark):
    payloads = [b'{"VendorID":2,"fare_amount":1.5,"x":{"a":1,"a":2}}', b'{"VendorID":3,"x":[{"b":{},"b":{}}],"store_and_fwd_flag":"Y"}']
    rows = decode_trip_messages(spark.createDataFrame([(0, i, T0, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [(r.vendorid, r.fare_amount, r.store_and_fwd_flag) for r in rows] == [(2, decimal.Decimal("1.5"), None), (3, None, "Y")]


@pytest.mark.parametrize("end", ["\u2028", "\u2029", "\u0085", "\x0b", "\x00"])
def test_only_json_white_space_may_follow_an_object(spark, end):
    payload = ('{"VendorID":2}' + end).encode()
    good, bad = split_trip_messages(spark.createDataFrame([(0, 0, T0, payload)], MESSAGE_SCHEMA))
    assert good.count() == 0 and bad.count() == 1


def test_trips_to_be_filtered_are_the_same_and_parsed_once(spark):
    # Made-up payloads for the test: the producer's form, an odd form, a null, and a message that comes twice.
    values = [*PAYLOADS, PAYLOADS[0], None, b'{"VendorID":1,"VendorID":3}', b'{"PULocationID":null}', b'{"VendorID":2,"x":{"a":1,"a":2}}']
    messages = spark.createDataFrame([(0, min(i, len(PAYLOADS)), T0, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    trips, same = decode_trip_messages(messages), decode_trip_messages(messages, filtered=True)
    assert same.schema == trips.schema
    assert sorted(map(str, same.collect())) == sorted(map(str, trips.collect()))
    found = same.where("pulocationid IS NOT NULL")
    assert found.count() == trips.where("pulocationid IS NOT NULL").count() == 3
    assert found._jdf.queryExecution().executedPlan().toString().count("RLIKE(") == 1
