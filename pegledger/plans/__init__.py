"""Warehouse model definitions, builds, refreshes and data quality checks."""
