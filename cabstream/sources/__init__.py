"""Readers and writers for the zone file, trip files, the trip topic and the demo table."""
