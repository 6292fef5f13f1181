"""Daily telemetry loads, data-quality gates, cost accounting and cold storage on PySpark."""

__version__ = "0.1.0"
