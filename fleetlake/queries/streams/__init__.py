"""Streaming jobs run against a replay of the input tables."""
