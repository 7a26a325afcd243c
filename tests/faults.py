"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pegledger.storage.table import Table

_publish = Table.publish
_stops_after: dict[str, bool] = {}


class Stopped(Exception):
    """Raised when a test injects a job failure."""


def publish_or_stop(table: Table, *args) -> None:
    """Replace `Table.publish` in all tests, raising `Stopped` if a fault is set for the table."""
    if _stops_after.get(table.location, True):
        _publish(table, *args)
    if table.location in _stops_after:
        raise Stopped(table.location)


@contextmanager
def stop_at_publish(table: Table, after: bool = False) -> Iterator[None]:
    """Inject a failure once the table's files are written, just before (or `after`) publishing."""
    _stops_after[table.location] = after
    try:
        yield
    finally:
        del _stops_after[table.location]
