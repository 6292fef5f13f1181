"""Ingestion queries: batch landing, silver loads, and daily and backfill runs."""
