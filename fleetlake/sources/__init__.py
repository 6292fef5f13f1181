"""Data sources and sinks: input tables, the landing zone, the lake and scratch storage."""
