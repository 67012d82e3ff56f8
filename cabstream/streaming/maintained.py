"""Per-batch state steps of the maintained trip views, and how each view is read.

Each family keeps only what its views can still need:

- views relative to the latest event keep that time and the rows still
  inside their span; since a maximum over insert-only input never falls, a
  row outside the span can never return and is dropped for good;
- all-time top-k views keep their current k leaders, since insert-only input
  never lets a dropped row back in.

Views are evaluated on read with the batch view functions, so a maintained
view and its batch form are the same code. A reader may pass a later clock
than the newest event; rows then expire without any new input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstream.functions.time import span
from cabstream.operators.joins import join_both_zones, join_zone
from cabstream.operators.ranking import top_k, trip_order
from cabstream.plans import views
from cabstream.schemas import DROPOFF, PICKUP, TRIP_NAMES
from cabstream.streaming.snapshots import State, scalar

# Spans of the views relative to the latest event.
RECENT_DROPOFF_SPAN = views.ONE_MINUTE
RECENT_PICKUP_SPAN = views.FIVE_MINUTES
AIRPORT_SPAN = views.ONE_HOUR
PICKUP_ZONE_SPAN = views.SEVENTEEN_HOURS


def _later(*times: dt.datetime | None) -> dt.datetime | None:
    known = [t for t in times if t is not None]
    return max(known) if known else None


def _clock_row(batch: DataFrame, **values: dt.datetime | int | None) -> DataFrame:
    """A one-row table of named values, built on the batch's session."""
    spark = batch.sparkSession
    cols = []
    for name, value in values.items():
        if isinstance(value, dt.datetime) or value is None:
            cols.append(F.lit(value).cast("timestamp_ntz").alias(name))
        else:
            cols.append(F.lit(value).cast("long").alias(name))
    return spark.range(1).select(*cols)


def _prior(state: State | None, name: str, fresh: DataFrame) -> DataFrame:
    """The stored part ``name`` joined by the batch's own rows."""
    return fresh if state is None else state[name].unionByName(fresh)


def _prior_time(state: State | None, column: str) -> dt.datetime | None:
    return None if state is None else scalar(state["clock"].select(column))


def _none_after(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


# Last-minute and last-five-minute views ----------------------------------------------

def recent_trips_step(state: State | None, batch: DataFrame, _batch_id: int) -> State:
    """Keep trips dropped off within a minute, or picked up within five minutes, of the newest dropoff."""
    trips = batch.select(*TRIP_NAMES)
    as_of = _later(_prior_time(state, "as_of"), scalar(trips.agg(F.max(DROPOFF))))
    merged = _prior(state, "trips", trips)
    if as_of is None:
        kept = _none_after(merged)
    else:
        dropoff_edge = F.lit(as_of) - span(RECENT_DROPOFF_SPAN)
        pickup_edge = F.lit(as_of) - span(RECENT_PICKUP_SPAN)
        kept = merged.where((F.col(DROPOFF) > dropoff_edge) | (F.col(PICKUP) > pickup_edge))
    return {"clock": _clock_row(batch, as_of=as_of), "trips": kept}


def recent_clock(state: State, as_of: dt.datetime | None = None) -> dt.datetime | None:
    """The view clock: the newest dropoff, or a later wall-clock time the reader supplies."""
    return _later(scalar(state["clock"].select("as_of")), as_of)


def _recent(state: State, zones: DataFrame, as_of, build) -> DataFrame:
    clock = recent_clock(state, as_of)
    trips = state["trips"]
    if clock is None:
        return build(_none_after(trips), zones, dt.datetime(1970, 1, 1))
    return build(trips, zones, clock)


def read_latest_1min(state: State, zones: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    return _recent(state, zones, as_of, views.latest_1min_trip_data)


def read_busiest_zones_1_min(state: State, zones: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    return _recent(state, zones, as_of, views.busiest_zones_1_min)


def read_longest_trip_1_min(state: State, zones: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    return _recent(state, zones, as_of, views.longest_trip_1_min)


# Main-airport layers ---------------------------------------------------------------------

def airport_layers_step(zones: DataFrame):
    """Layers over the main-airport pickups: the pickups, their latest time, the one-hour count.

    The pickups of each batch go to the appended part ``pickups``, the
    append-only bottom layer; the state carries the latest time, the running
    number of pickups, the pickups within the hour before the latest and their
    number. All are committed together, so they always reflect the same batches.
    """

    def step(state: State | None, batch: DataFrame, _batch_id: int) -> State:
        pickups = views.airport_pu(batch, zones)
        latest = _later(_prior_time(state, "latest_pickup_time"), scalar(pickups.agg(F.max(PICKUP))))
        before = 0 if state is None else scalar(state["clock"].select("airport_pickups"))
        total = int(before or 0) + pickups.count()
        merged = _prior(state, "recent", pickups)
        recent = (_none_after(merged) if latest is None
                  else views.pickups_within(merged, F.lit(latest), AIRPORT_SPAN))
        clock = _clock_row(batch, latest_pickup_time=latest, airport_pickups=total)
        return {"clock": clock, "recent": recent, "pickups": pickups, "last_hour": recent.agg(F.count(F.lit(1)).alias("cnt"))}

    return step


def read_airport_layers(state: State | None, spark=None) -> DataFrame:
    """One row: latest_pickup_time, airport_pickups and the one-hour count ``cnt``."""
    if state is None:
        return spark.range(1).select(
            F.lit(None).cast("timestamp_ntz").alias("latest_pickup_time"),
            F.lit(0).cast("long").alias("airport_pickups"), F.lit(0).cast("long").alias("cnt"))
    return state["clock"].select("latest_pickup_time", "airport_pickups").crossJoin(state["last_hour"])


# All-time longest trips --------------------------------------------------------------------

LONGEST_COLUMNS = [PICKUP, DROPOFF, "pickup_zone", "dropoff_zone", "trip_distance"]


def longest_trips_step(zones: DataFrame, k: int = 10):
    def step(state: State | None, batch: DataFrame, _batch_id: int) -> State:
        fresh = top_k(join_both_zones(batch, zones).select(*LONGEST_COLUMNS), trip_order(), k)
        return {"top": top_k(_prior(state, "top", fresh), trip_order(), k)}

    return step


# Latest dropoff ------------------------------------------------------------------------------

def latest_dropoff_step(state: State | None, batch: DataFrame, _batch_id: int) -> State:
    """Keep the newest dropoff time and the trips that end exactly then."""
    rows = batch.select("dolocationid", DROPOFF)
    latest = _later(_prior_time(state, "latest"), scalar(rows.agg(F.max(DROPOFF))))
    merged = _prior(state, "rows", rows)
    kept = _none_after(merged) if latest is None else merged.where(F.col(DROPOFF) == F.lit(latest))
    return {"clock": _clock_row(batch, latest=latest), "rows": kept}


def read_latest_dropoff(state: State, zones: DataFrame) -> DataFrame:
    return join_zone(state["rows"], zones, "dropoff").select(
        F.col("dropoff_zone").alias("taxi_zone"), F.col(DROPOFF).alias("latest_dropoff_time"))


# Busiest pickup zones in the 17 hours up to the newest pickup ----------------------------------

def pickup_span_step(state: State | None, batch: DataFrame, _batch_id: int) -> State:
    """Keep pickup counts per (zone id, exact time) no older than 17 hours before the newest pickup."""
    fresh = batch.groupBy("pulocationid", PICKUP).agg(F.count(F.lit(1)).alias("n"))
    latest = _later(_prior_time(state, "latest"), scalar(fresh.agg(F.max(PICKUP))))
    merged = _prior(state, "counts", fresh).groupBy("pulocationid", PICKUP).agg(F.sum("n").alias("n"))
    kept = (_none_after(merged) if latest is None
            else merged.where(F.col(PICKUP) >= F.lit(latest) - span(PICKUP_ZONE_SPAN)))
    return {"clock": _clock_row(batch, latest=latest), "counts": kept}


def read_busiest_pickup_zones(state: State, zones: DataFrame, k: int = 3) -> DataFrame:
    counted = join_zone(state["counts"], zones, "pickup").groupBy("pickup_zone").agg(
        F.sum("n").cast("long").alias("cnt"))
    return top_k(counted, [F.desc("cnt"), F.asc_nulls_first("pickup_zone")], k)
