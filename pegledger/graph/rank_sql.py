"""DuckDB SQL implementation of PageRank."""

from pegledger.graph.network_sql import SEND_EDGES

ADDRESS_RANK = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM ({SEND_EDGES})
    ), nodes AS MATERIALIZED (
        SELECT address, count(*) OVER () AS n, address NOT IN (SELECT src FROM edges) AS is_sink
        FROM (SELECT DISTINCT unnest([src, dst]) AS address FROM edges)
    ), ranks (iteration, address, score) AS (
        SELECT 0, address, 1 / n FROM nodes
        UNION ALL
        SELECT iteration + 1, address,
            0.15 / n + 0.85 * (coalesce(got, 0) + sum(if(is_sink, score, 0)) OVER () / n)
        FROM ranks JOIN nodes USING (address)
        LEFT JOIN (
            SELECT dst AS address, sum(score * share) AS got
            FROM ranks JOIN edges ON src = ranks.address GROUP BY dst
        ) USING (address)
        WHERE iteration < 20
    )
    SELECT address, score FROM ranks WHERE iteration = 20"""
