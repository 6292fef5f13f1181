"""Fleet analytics: user and device metrics, dashboards and models."""
