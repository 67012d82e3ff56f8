"""Physical plans: zone lookups broadcast, filters and columns reach the scan,
top-k avoids a global sort, and nothing runs through a Python UDF."""

from pyspark.sql import functions as F

from cabstream.operators.ranking import with_position
from cabstream.plans import jobs, views
from cabstream.sources.messages import read_messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_join_is_broadcast_and_scan_is_pruned(spark, data_root):
    plan = _plan(jobs.total_airport_pickups(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(Zone), StringEndsWith(Zone,Airport)" in plan
    assert "ReadSchema: struct<PULocationID:bigint>" in plan


def test_top_k_takes_ordered_rows_without_global_sort(spark, data_root):
    plan = _plan(jobs.longest_trips_all_time(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_time_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.recent_dropoffs_raw(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(tpep_dropoff_datetime), GreaterThan(tpep_dropoff_datetime" in plan


def test_no_python_udf_in_any_view(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    for job in (jobs.decode_trip_messages, jobs.zone_pair_trip_times, jobs.avg_fare_change_log,
                jobs.recent_trips_latest_first, jobs.busiest_pickup_zones_17h):
        plan = _plan(job(spark, data_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_slowest_pairs_scan_trips_once(spark, data_root):
    plan = _plan(jobs.slowest_zone_pair_count(spark, f"{data_root}/sf0.01"))
    assert plan.count("ReadSchema: struct<tpep_pickup_datetime") == 1


def test_fare_changes_match_each_message_once(spark, data_root):
    messages = read_messages(spark, f"{data_root}/sf0.01/trip_messages.parquet")
    assert _plan(views.avg_fare_change_log(views.hourly_batches(messages))).count("RLIKE(") == 1


def test_positions_are_gap_free_over_many_partitions(spark):
    rows = spark.range(20_000).selectExpr("id", "pmod(xxhash64(id), 500) AS n")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = with_position(rows, [F.desc("n"), F.asc("id")]).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = sorted(got, key=lambda r: (-r.n, r.id))
    assert [r.position for r in want] == list(range(1, 20_001))
