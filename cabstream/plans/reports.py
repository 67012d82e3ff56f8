"""Reports on the trip history: revenue, use of the fleet, slow trips and faulty records.

``trips`` has the 19-column trip schema and ``zones`` the zone dimension, as in
:mod:`cabstream.plans.views`. Times are taken as written, and repeated trips count separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstream.functions.time import EPOCH
from cabstream.operators.aggregates import anomalous_pairs, pair_stats, trip_seconds
from cabstream.operators.joins import join_both_zones, join_zone, zone_lookup
from cabstream.schemas import DROPOFF, PICKUP, TRIP_NAMES

CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "airport_fee", "total_amount")
HOUR_MICROS = 3_600_000_000


def _into_hour(ts: str) -> Column:
    """Microseconds since the start of the clock hour."""
    return F.pmod(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(ts)), F.lit(HOUR_MICROS))


def _hour(ts: str) -> Column:
    return F.timestamp_add("MICROSECOND", -_into_hour(ts), F.col(ts))


def daily_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and the exact sum of every charge per day and pickup zone name; refunds lower the sums."""
    joined = join_zone(trips.where(F.col(PICKUP).isNotNull()), zones, "pickup")
    return joined.groupBy(F.to_date(PICKUP).alias("pickup_date"), "pickup_zone").agg(
        F.count(F.lit(1)).alias("num_trips"), *(F.sum(c).cast("decimal(28,4)").alias(c) for c in CHARGES))


def hourly_zone_pair_trip_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip times per ordered zone pair and hour of the day of pickup, all days together."""
    hour = F.hour(PICKUP).alias("pickup_hour")
    return pair_stats(join_both_zones(trips.where(F.col(PICKUP).isNotNull()), zones), hour).select(
        "pickup_zone", "dropoff_zone", "pickup_hour", "num_trips", "avg_s", "min_s", "max_s")


def zone_pair_anomaly_trips(trips: DataFrame, zones: DataFrame, factor: float = 10.0) -> DataFrame:
    """Trips that take at least ``factor`` times the positive average of their zone pair.

    Only pairs whose longest trip goes that far can have one, so the trips meet these few pairs and not all.
    """
    enriched = join_both_zones(trips, zones)
    slow = anomalous_pairs(pair_stats(enriched), factor).select(
        F.col("pickup_zone").alias("_from"), F.col("dropoff_zone").alias("_to"), "avg_s")
    same = F.col("pickup_zone").eqNullSafe(F.col("_from")) & F.col("dropoff_zone").eqNullSafe(F.col("_to"))
    return trip_seconds(enriched).join(slow, same & (F.col("trip_s") >= F.lit(float(factor)) * F.col("avg_s"))).select(
        *TRIP_NAMES, "pickup_zone", "dropoff_zone", "trip_s", "avg_s")


def hourly_zone_cab_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Cabs that arrive in and leave each zone per hour, and what the zone has gained since midnight.

    Both ends of a trip are counted by zone id and hour in one pass before names are looked up.
    """
    ends = trips.select(F.inline(F.array(
        F.struct(F.col("pulocationid").alias("id"), _hour(PICKUP).alias("hour_start"), F.lit(1).alias("left"), F.lit(0).alias("came")),
        F.struct(F.col("dolocationid").alias("id"), _hour(DROPOFF).alias("hour_start"), F.lit(0).alias("left"), F.lit(1).alias("came")))))
    counted = ends.where("id is not null and hour_start is not null").groupBy("id", "hour_start").agg(
        F.sum("left").alias("left"), F.sum("came").alias("came"))
    named = counted.join(zone_lookup(zones, "end"), F.col("id") == F.col("end_location_id"))
    hours = named.groupBy(F.col("end_zone").alias("zone"), "hour_start").agg(
        F.sum("left").alias("pickups"), F.sum("came").alias("dropoffs")).withColumn("gained", F.col("dropoffs") - F.col("pickups"))
    today = Window.partitionBy("zone", F.to_date("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("gained_today", F.sum("gained").over(today))


def hourly_fleet_occupancy(trips: DataFrame) -> DataFrame:
    """The greatest and the average number of cabs occupied at once in each hour with a pickup.

    A trip occupies a cab from its pickup up to, but not including, its dropoff; one that does not end after it
    begins occupies none. Trips become changes of the number of occupied cabs, summed for each instant. Every hour
    orders its own instants, on top of the cabs carried over from earlier hours, so a long trip costs no row for
    each hour that it lasts.
    """
    rides = trips.where(F.col(DROPOFF) > F.col(PICKUP)).withColumn("hour", _hour(PICKUP))
    changes = rides.select(F.inline(F.array(*(
        F.struct(F.col(at).alias("at"), F.lit(step).alias("step"), F.lit(picked).alias("pickups"))
        for at, step, picked in (("hour", 0, 0), (PICKUP, 1, 1), (DROPOFF, -1, 0))))))
    instants = changes.groupBy("at").agg(F.sum("step").alias("step"), F.sum("pickups").alias("pickups")).withColumn("hour_start", _hour("at"))

    so_far = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = instants.withColumn("level", F.sum("step").over(so_far)).groupBy("hour_start").agg(
        F.sum("step").alias("step"), F.sum("pickups").alias("pickups"), F.max("level").alias("top"),
        F.min_by("at", F.struct(-F.col("level"), F.col("at"))).alias("peak_time"),
        F.sum(F.col("step") * (HOUR_MICROS - _into_hour("at"))).alias("micros"))
    # One row for each hour of the history is few enough for a single ordered pass.
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("step").over(earlier), F.lit(0))
    return hours.withColumn("carried", carried).where("pickups > 0").select(
        "hour_start", (F.col("carried") + F.col("top")).alias("peak_occupied"), "peak_time",
        (F.col("carried") + F.col("micros") / HOUR_MICROS).alias("avg_occupied"))


def screen_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add problems, the list of field definitions that a trip breaks; empty for a sound one. Nulls break none."""
    ids = zones.select(F.col("location_id").cast("long").alias("_id")).where("_id is not null").distinct()
    known = trips
    for role, key in (("_from", "pulocationid"), ("_to", "dolocationid")):
        known = known.join(ids.withColumnRenamed("_id", role), F.col(key) == F.col(role), "left")
    rate = F.col("ratecodeid")
    broken = {
        "vendor": ~F.col("vendorid").isin(1, 2),
        "rate_code": ~(rate.between(1, 6) & (rate == F.floor(rate))),
        "payment_type": ~F.col("payment_type").between(1, 6),
        "times": F.col(DROPOFF) < F.col(PICKUP),
        "pickup_zone": F.col("pulocationid").isNotNull() & F.col("_from").isNull(),
        "dropoff_zone": F.col("dolocationid").isNotNull() & F.col("_to").isNull(),
    }
    problems = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in broken.items())))
    return known.select(*TRIP_NAMES, problems.alias("problems"))
