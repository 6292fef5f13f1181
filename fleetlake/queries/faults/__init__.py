"""Fault injection queries for testing the data quality rules."""
