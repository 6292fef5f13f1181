"""Data quality scores, constraint checks and profiles for raw batches."""
