"""DuckDB SQL implementation of fund tracing that enumerates all time-ordered paths."""

from pegledger.analytics.patterns_sql import SENDS_BETWEEN_ADDRESSES

FUND_TRACING = f"""
    WITH RECURSIVE steps AS MATERIALIZED (FROM ({SENDS_BETWEEN_ADDRESSES}) WHERE denom = 'uusdc'),
    origins AS (SELECT address FROM address_labels WHERE kind = 'farm'),
    trails (address, moment, hops) AS (
        SELECT receiver, block_timestamp, 1 FROM steps WHERE sender IN (FROM origins)
        UNION
        SELECT receiver, block_timestamp, hops + 1
        FROM trails JOIN steps ON sender = address AND block_timestamp > moment
    )
    SELECT address, min(moment) AS reached_at, min(hops) AS fewest_hops
    FROM trails WHERE address NOT IN (FROM origins) GROUP BY address"""
