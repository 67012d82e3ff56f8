"""Named trip analytics over a trip table and the zone dimension.

``trips`` has the 19-column trip schema; ``zones`` has location_id, borough,
zone and service_zone. Time filters take an explicit clock ``as_of`` so that
results are reproducible; there is never an upper bound on time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstream.functions.time import EPOCH
from cabstream.operators.aggregates import (
    anomalous_pairs, fare_change_log, fare_windows, pair_stats, slowest_pairs)
from cabstream.operators.filters import (
    MAIN_AIRPORT_BOROUGH, MAIN_AIRPORT_ZONE, after, airport_zones, zone_named)
from cabstream.operators.joins import join_both_zones, join_zone
from cabstream.operators.ranking import count_top_k, group_medians, top_k, trip_order, with_position
from cabstream.schemas import DROPOFF, PICKUP, TRIP_NAMES
from cabstream.sources.messages import decode_trip_messages

ONE_MINUTE = dt.timedelta(minutes=1)
FIVE_MINUTES = dt.timedelta(minutes=5)
ONE_HOUR = dt.timedelta(hours=1)
SEVENTEEN_HOURS = dt.timedelta(hours=17)

Clock = dt.datetime | str | Column | None


# Recent trips ---------------------------------------------------------------

def recent_dropoffs_raw(trips: DataFrame, as_of: Clock, window: dt.timedelta = ONE_MINUTE) -> DataFrame:
    """Zone ids and times of trips dropped off after ``as_of - window``; no zone lookup."""
    return after(trips, DROPOFF, as_of, window).select("pulocationid", "dolocationid", PICKUP, DROPOFF)


def latest_1min_trip_data(trips: DataFrame, zones: DataFrame, as_of: Clock,
                          window: dt.timedelta = ONE_MINUTE) -> DataFrame:
    """Trips dropped off after ``as_of - window`` with both zone names."""
    recent = after(trips, DROPOFF, as_of, window)
    return join_both_zones(recent, zones).select("pickup_zone", "dropoff_zone", PICKUP, DROPOFF)


def recent_trips_latest_first(trips: DataFrame, zones: DataFrame, as_of: Clock) -> DataFrame:
    """The last-minute view, newest dropoff first, with an explicit gap-free position."""
    order = [F.desc_nulls_first(DROPOFF), F.desc_nulls_first(PICKUP),
             F.asc_nulls_first("pickup_zone"), F.asc_nulls_first("dropoff_zone")]
    return with_position(latest_1min_trip_data(trips, zones, as_of), order)


def busiest_zones_1_min(trips: DataFrame, zones: DataFrame, as_of: Clock, k: int = 10,
                        window: dt.timedelta = ONE_MINUTE) -> DataFrame:
    """The ``k`` dropoff zone names with most dropoffs after ``as_of - window``."""
    recent = join_zone(after(trips, DROPOFF, as_of, window), zones, "dropoff")
    return count_top_k(recent, "dropoff_zone", "last_1_min_dropoff_cnt", k)


def longest_trip_1_min(trips: DataFrame, zones: DataFrame, as_of: Clock, k: int = 10,
                       window: dt.timedelta = FIVE_MINUTES) -> DataFrame:
    """Top ``k`` trips by distance among pickups after ``as_of - window`` (five minutes)."""
    recent = join_both_zones(after(trips, PICKUP, as_of, window), zones)
    return longest_rows(recent, k)


def longest_rows(enriched: DataFrame, k: int = 10) -> DataFrame:
    cols = [PICKUP, DROPOFF, "pickup_zone", "dropoff_zone", "trip_distance"]
    return top_k(enriched.select(*cols), trip_order(), k)


# All-time leaderboards --------------------------------------------------------

def top_dropoff_zones_all_time(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(join_zone(trips, zones, "dropoff"), "dropoff_zone", "dropoff_cnt", k)


def longest_trips_all_time(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    return longest_rows(join_both_zones(trips, zones), k)


# Airports ---------------------------------------------------------------------

def airport_pickup_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips picked up at a zone whose name ends in 'Airport', with that name."""
    joined = join_zone(trips, airport_zones(zones), "pickup")
    return joined.select(F.col("pickup_zone").alias("zone"), "pulocationid", PICKUP, DROPOFF,
                         "trip_distance", "fare_amount")


def total_airport_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per airport zone name (equal names from different ids merge)."""
    joined = join_zone(trips.select("pulocationid"), airport_zones(zones), "pickup")
    return joined.groupBy(F.col("pickup_zone").alias("zone")).agg(
        F.count(F.lit(1)).alias("cnt")).select("cnt", "zone")


def airport_pu(trips: DataFrame, zones: DataFrame, borough: str = MAIN_AIRPORT_BOROUGH,
               zone: str = MAIN_AIRPORT_ZONE) -> DataFrame:
    """Pickups at the main airport zone: pickup time and zone id."""
    ids = zone_named(zones, borough, zone).select(F.col("location_id").cast("long").alias("_id"))
    joined = trips.join(ids, F.col("pulocationid") == F.col("_id"))
    return joined.select(PICKUP, "pulocationid")


def latest_airport_pickup(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Latest pickup at the main airport; one row, null when there is none."""
    return airport_pu(trips, zones, **kw).agg(F.max(PICKUP).alias("latest_pickup_time"))


def pickups_within(pickups: DataFrame, latest: Column, window: dt.timedelta = ONE_HOUR) -> DataFrame:
    return after(pickups, PICKUP, latest, window)


def airport_pickups_1hr_before(trips: DataFrame, zones: DataFrame, **kw) -> DataFrame:
    """Main-airport pickups strictly after the latest one there minus one hour."""
    pickups = airport_pu(trips, zones, **kw)
    latest = pickups.select(F.max(PICKUP)).scalar()
    return pickups_within(pickups, latest).agg(F.count(F.lit(1)).alias("cnt"))


# Enrichment ----------------------------------------------------------------------

ZONE_FIELDS = ("zone", "borough")
ENRICHED_EXTRA = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]


def enrich_trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with both zone ids known, plus zone names and boroughs."""
    return join_both_zones(trips, zones, ZONE_FIELDS).select(*TRIP_NAMES, *ENRICHED_EXTRA)


# Fare windows ------------------------------------------------------------------------

def avg_fare_amt(trips: DataFrame) -> DataFrame:
    return fare_windows(trips, "1 minute", "min")


def avg_fare_per_hour(trips: DataFrame) -> DataFrame:
    return fare_windows(trips, "1 hour", "hour")


def avg_fare_windows_by_rides(trips: DataFrame) -> DataFrame:
    """Per-minute windows, fewest rides first, with an explicit gap-free position."""
    order = [F.asc("num_rides_per_min"), F.asc("window_start")]
    return with_position(avg_fare_amt(trips), order)


# Latest-event views ----------------------------------------------------------------------

def latest_dropoff_time(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Dropoff zone names of the trips ending at the latest dropoff time.

    The maximum is over all trips before the zone lookup, so the result is
    empty when the latest trips have unknown zones.
    """
    latest = trips.select(F.max(DROPOFF)).scalar()
    at_latest = trips.where(F.col(DROPOFF) == latest)
    return join_zone(at_latest, zones, "dropoff").select(
        F.col("dropoff_zone").alias("taxi_zone"), F.col(DROPOFF).alias("latest_dropoff_time"))


def busiest_pickup_zones_17h(trips: DataFrame, zones: DataFrame, k: int = 3,
                             window: dt.timedelta = SEVENTEEN_HOURS) -> DataFrame:
    """Top ``k`` pickup zone names in the ``window`` up to the latest pickup, both ends included."""
    latest = trips.select(F.max(PICKUP)).scalar()
    recent = after(trips, PICKUP, latest, window, inclusive=True)
    return count_top_k(join_zone(recent, zones, "pickup"), "pickup_zone", "cnt", k)


# Zone pairs ---------------------------------------------------------------------------------

def zone_pair_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return pair_stats(join_both_zones(trips, zones))


def zone_pair_trip_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return zone_pair_stats(trips, zones).select("pickup_zone", "dropoff_zone", "avg_s", "min_s", "max_s")


def slowest_zone_pair(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return slowest_pairs(zone_pair_stats(trips, zones))


def slowest_zone_pair_count(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return slowest_pairs(zone_pair_stats(trips, zones), with_count=True)


def zone_pair_anomalies(trips: DataFrame, zones: DataFrame, factor: float = 10.0) -> DataFrame:
    return anomalous_pairs(zone_pair_stats(trips, zones), factor)


# Fare sink ----------------------------------------------------------------------------------------

def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour holding instant ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3600))


def hourly_batches(messages: DataFrame) -> DataFrame:
    """Decoded trips tagged with their delivery batch: the broker clock hour (UTC)."""
    decoded = decode_trip_messages(messages, keep=("timestamp",), filtered=True)
    return decoded.withColumn("batch_start", utc_hour(F.col("timestamp"))).drop("timestamp")


def avg_fare_change_log(batched_trips: DataFrame) -> DataFrame:
    """Every new version of a per-minute fare window, per batch; window bounds not delivered."""
    log = fare_change_log(batched_trips, "batch_start")
    return log.select("avg_fare_amount_per_min", "num_rides_per_min", "batch_start")


def measure_extremes(keyed: DataFrame) -> DataFrame:
    return keyed.agg(F.max("avg_fare_amount_per_min").alias("max_avg_fare"),
                     F.min("avg_fare_amount_per_min").alias("min_avg_fare"))


# Delays of the topic ----------------------------------------------------------------------------------

def live_view_misses(messages: DataFrame) -> DataFrame:
    """Per hour of arrival (UTC): trips, those too late for the recent-trip views, and the median and greatest delay.

    A trip's delay is its broker time minus its dropoff. It misses the last-minute view if it ended a minute or more
    before it arrived, and the longest-trips view if it began five minutes or more before; so does one without the time.
    """
    trips = decode_trip_messages(messages.select("timestamp", "value"), keep=("timestamp",))
    arrival = F.unix_micros("timestamp")

    def since(ts: str) -> Column:
        return arrival - F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(ts))

    def missed(ts: str, span: dt.timedelta) -> Column:
        return F.count_if(F.coalesce(since(ts) >= span // dt.timedelta(microseconds=1), F.lit(True)))

    hour = utc_hour(F.col("timestamp")).alias("hour_start")
    per_hour = trips.groupBy(hour).agg(
        F.count(F.lit(1)).alias("num_trips"), missed(DROPOFF, ONE_MINUTE).alias("missed_last_minute"),
        missed(PICKUP, FIVE_MINUTES).alias("missed_longest"), (F.max(since(DROPOFF)) / 1e6).alias("max_delay_s"))
    medians = group_medians(trips.select(hour, since(DROPOFF).alias("delay")), "hour_start", "delay")
    return per_hour.join(medians, "hour_start", "left").select(
        "hour_start", "num_trips", "missed_last_minute", "missed_longest", (F.col("median") / 1e6).alias("median_delay_s"), "max_delay_s")
