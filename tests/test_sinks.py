"""Keyed targets: appends, compaction and replays leave one row for each key, the newest."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cabstream.plans import jobs
from cabstream.plans import reference_sql as sql
from cabstream.schemas import MESSAGE_SCHEMA
from cabstream.streaming.sinks import KeyedTarget
from compare import duck, same_rows


def test_target_equals_the_newest_rows_whenever_it_is_compacted(spark, scratch):
    rng, expected = random.Random(5), {}
    target = KeyedTarget(spark, f"{scratch}/target", "k int, v string, n bigint", ["k"], "n")
    assert target.read().count() == 0
    target.compact()
    for batch in range(6):
        rows = [(rng.choice([None, *range(8)]), rng.choice([None, "", f"v{batch}"]), 100 * batch + i) for i in range(10)]
        expected |= {k: (k, v, n) for k, v, n in rows}
        for _ in range(1 + batch % 2):
            target.append(spark.createDataFrame(rows, "k int, v string, n bigint"), batch)
        if batch in (1, 4):
            held = target.read()
            before = sorted(held.collect(), key=repr)
            target.compact()
            assert sorted(held.collect(), key=repr) == before
        assert sorted(map(tuple, target.read().collect()), key=repr) == sorted(expected.values(), key=repr)
    assert target.appended().count() == 60 and target.appended(after=4).count() == 10


def test_an_append_reads_nothing_of_the_target(spark, scratch):
    target = KeyedTarget(spark, f"{scratch}/large_target", "k bigint", ["k"])
    target.append(spark.range(100_000).withColumnRenamed("id", "k"), 0)
    target.compact()
    before = set(target.compacted.versions_after(-1))
    target.append(spark.range(5).withColumnRenamed("id", "k"), 1)
    assert spark.read.parquet(f"{target.log.versions_after(0)[1]}/rows").count() == 5
    assert set(target.compacted.versions_after(-1)) == before and target.read().count() == 100_000


def test_hours_delivered_again_add_nothing(spark, data_root, scratch):
    odd, sink = f"{data_root}/odd", f"{scratch}/hourly_sink"
    for _ in range(2):
        ok, why = same_rows(jobs.avg_fare_change_log(spark, odd, sink).collect(), duck(odd, sql.AVG_FARE_CHANGE_LOG)[1])
        assert ok, why
    assert spark.read.parquet(sink).select(F.col("batch_start")).distinct().count() > 1


def test_fare_sink_takes_odd_messages(spark, scratch):
    # Made-up messages for the test. Both hours revise the window at minute 0; each also has a window without any fare.
    early, late = (dt.datetime(2025, 4, 2, hour, tzinfo=dt.timezone.utc) for hour in (12, 13))

    def trip(minute: int, fare: str, key: str = "tpep_pickup_datetime") -> bytes:
        return f'{{"{key}":{1743588000000 + 60_000 * minute},"fare_amount":{fare}}}'.encode()

    sent = [(early, trip(0, "10")), (early, b" " + trip(0, "null", "TPEP_pickup_datetime")), (early, trip(5, "null")),
            (early, b'{"tpep_pickup_datetime":null,"fare_amount":70}'), (early, b'{"fare_amount":80}'), (early, b"{}"), (early, b"no trip"), (early, None),
            (late, trip(0, "25")), (late, trip(0, "25")), (late, trip(6, "null"))]
    rows = [(0, i, at, value) for i, (at, value) in enumerate(sent)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/odd_fares/trip_messages.parquet")
    pairs = [tuple(r) for r in jobs.avg_fare_sink_table(spark, f"{scratch}/odd_fares").collect()]
    assert sorted(pairs, key=repr) == [(10.0, 2), (20.0, 4), (None, 1)]
