"""Warehouse spend, cost optimization and table lineage queries."""
