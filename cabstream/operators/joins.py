"""Joining trips to the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_lookup(zones: DataFrame, prefix: str, columns: tuple[str, ...] = ("zone",)) -> DataFrame:
    """Zone rows keyed by a bigint id, with columns renamed ``<prefix>_<column>``."""
    return zones.select(
        F.col("location_id").cast("long").alias(f"{prefix}_location_id"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in columns],
    )


def join_zone(trips: DataFrame, zones: DataFrame, role: str,
              columns: tuple[str, ...] = ("zone",)) -> DataFrame:
    """Inner join on the pickup (``role="pickup"``) or dropoff zone id.

    Trips whose id is null or unknown drop out. Adds ``<role>_<column>`` for
    each requested zone column.
    """
    key = {"pickup": "pulocationid", "dropoff": "dolocationid"}[role]
    lookup = zone_lookup(zones, role, columns)
    joined = trips.join(lookup, F.col(key) == F.col(f"{role}_location_id"), "inner")
    return joined.drop(f"{role}_location_id")


def join_both_zones(trips: DataFrame, zones: DataFrame,
                    columns: tuple[str, ...] = ("zone",)) -> DataFrame:
    """Both zone lookups; a trip must match on pickup and on dropoff."""
    return join_zone(join_zone(trips, zones, "pickup", columns), zones, "dropoff", columns)
