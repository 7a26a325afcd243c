"""DuckDB SQL implementation of address clustering."""

from pegledger.graph.network_sql import SEND_EDGES

ADDRESS_CLUSTERS = f"""
    WITH RECURSIVE edges AS MATERIALIZED ({SEND_EDGES}),
    links AS (SELECT DISTINCT unnest([src, dst]) AS near, unnest([dst, src]) AS far FROM edges),
    nodes AS (
        SELECT near AS address, count(*) AS counterparties, count(*) > 50 AS is_service
        FROM links GROUP BY near
    ), ordinary AS MATERIALIZED (
        FROM links
        WHERE near IN (SELECT address FROM nodes WHERE NOT is_service)
            AND far IN (SELECT address FROM nodes WHERE NOT is_service)
    ), reach (address, origin) AS (
        SELECT address, address FROM nodes
        UNION SELECT far, origin FROM reach JOIN ordinary ON near = address WHERE origin < far
    )
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM nodes
    JOIN (SELECT address, min(origin) AS cluster_id FROM reach GROUP BY 1) USING (address)"""
