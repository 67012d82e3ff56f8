"""cabstream: trip analytics on Spark, in batch and on streams.

The library reads a zone dimension, historical trip files and a trip message
topic, and computes the analytics a city taxi dashboard needs: airport pickup
counts, recent-trip views, busiest zones, longest trips, per-minute fare
windows and origin-to-destination trip-time statistics. Each analytic is a
pure function of DataFrames; the streaming jobs in ``cabstream.streaming``
keep the same results current as messages arrive.
"""

__all__ = ["schemas", "config"]
