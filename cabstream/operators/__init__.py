"""Relational building blocks: zone lookups, filters, aggregates, top-k and ranking."""
