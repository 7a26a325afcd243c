"""Stablecoin ledger analytics on Spark: supply, volume and user reports, and supporting jobs."""

__version__ = "0.1.0"
