"""Structured Streaming jobs that keep the trip analytics current.

Append-only views and running aggregates use Structured Streaming's own
operators. Views that must withdraw rows (expiry by clock, dynamic filters on
a running maximum, top-k with expiry) keep the rows they may still need in a
versioned snapshot table, updated per micro-batch by ``foreachBatch``, and
evaluate the batch view function on that snapshot when read.
"""
