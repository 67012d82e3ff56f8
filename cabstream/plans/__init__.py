"""The named trip analytics, each a pure function of DataFrames.

Batch jobs call these on tables; the streaming jobs call the same functions on
the rows they retain, so a maintained view and its batch form cannot drift.
"""
