"""Schemas, reader and month-partitioned loader for the indexer's raw tables."""

from pegledger.sources.reader import Sources

__all__ = ["Sources"]
