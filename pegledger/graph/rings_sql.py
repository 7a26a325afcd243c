"""DuckDB SQL implementation of three-address ring detection."""

from pegledger.analytics.patterns_sql import SENDS_BETWEEN_ADDRESSES

CIRCULAR_SEND_RINGS = f"""
    WITH legs AS MATERIALIZED (
        SELECT denom, sender, receiver, count(*) AS sends, sum(amount) AS volume
        FROM ({SENDS_BETWEEN_ADDRESSES}) GROUP BY ALL
    )
    SELECT a.denom, a.sender AS address_a, b.sender AS address_b, c.sender AS address_c,
        a.sends + b.sends + c.sends AS sends, least(a.volume, b.volume, c.volume) AS ring_volume
    FROM legs AS a
    JOIN legs AS b ON b.denom = a.denom AND b.sender = a.receiver
    JOIN legs AS c ON c.denom = a.denom AND c.sender = b.receiver AND c.receiver = a.sender
    WHERE a.sender < b.sender AND a.sender < c.sender"""
