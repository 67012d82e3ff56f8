"""Joins with very common keys against a plain dictionary."""

from collections import Counter

from pyspark.sql import functions as F

from cabstream.llm.common_keys import join_dealt


def test_every_row_meets_its_partner_once(spark):
    keys = ["hot"] * 500 + ["warm"] * 60 + [None] * 200 + [f"k{i}" for i in range(100)] + ["unknown"] * 90
    rows = spark.createDataFrame(list(enumerate(keys)), "n int, k string")
    counts = Counter(k for k in keys if k not in (None, "unknown"))
    table = spark.createDataFrame([(k, c, k.upper()) for k, c in counts.items()], "k string, copies bigint, name string")
    found = join_dealt(rows, table, "k", "n", part=50, common=2)
    assert found.columns == ["n", "k", "name"]
    assert sorted(map(tuple, found.collect())) == [(n, k, k.upper() if k in counts else None) for n, k in enumerate(keys)]


def test_a_common_key_is_spread(spark):
    rows = spark.range(4000).select("id", F.lit("hot").alias("k"))
    table = spark.createDataFrame([("hot", 4000, 1)], "k string, copies bigint, x int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = join_dealt(rows, table, "k", "id", part=100).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(t["count"] for t in tasks) == 4000 and max(t["count"] for t in tasks) < 2000
