"""Address profiles, sessions and the adoption funnel in plain DuckDB SQL."""

from pegledger.plain_sql import (
    UTC_DATE,
    IS_LOCK,
    IS_SEND,
    IS_VAULT,
    UTC_TIME,
    matches_attribute,
    scalar,
    settled,
)

# Maps each role to its source table, address expression and filter condition.
_ROLES = {
    "sends_out": ("tx_messages", scalar("message", "$.from_address"), IS_SEND),
    "sends_in": ("tx_messages", scalar("message", "$.to_address"), IS_SEND),
    "bridge_out": ("bridge_transfers", "sender", "true"),
    "bridge_in": ("bridge_transfers", "receiver", "true"),
    "cctp_out": ("cctp_transactions", "sender", "true"),
    "cctp_in": ("cctp_transactions", "receiver", "true"),
    "swap_count": ("swaps", "sender", "true"),
    "vault_count": ("tx_messages", scalar("message", "$.signer"), IS_VAULT),
}
_ACTIONS = " UNION ALL ".join(
    f"SELECT '{role}' AS role, {address} AS address, {UTC_DATE} AS date"
    f" FROM {settled(table)} WHERE {condition}"
    for role, (table, address, condition) in _ROLES.items()
)
_ROLE_COUNTS = ", ".join(
    f"count(*) FILTER (role = '{role}') AS {role}" for role in _ROLES
)

ADDRESS_PROFILES = f"""
    SELECT address, {_ROLE_COUNTS}, count(DISTINCT date) AS active_days, min(date) AS first_date,
        max(date) AS last_date
    FROM ({_ACTIONS}) WHERE starts_with(address, 'home') GROUP BY address"""

ADDRESS_SESSIONS = f"""
    WITH acts AS (
        SELECT DISTINCT attribute_value AS address, tx_id, block_height, {UTC_TIME} AS moment
        FROM {settled("message_events")}
        WHERE {matches_attribute("sender", "message")} AND attribute_value IS NOT NULL
    ), paused AS (
        SELECT *,
            moment > lag(moment) OVER (PARTITION BY address ORDER BY moment) + INTERVAL 30 MINUTES
                AS after_pause
        FROM acts
    )
    SELECT address, min(moment) AS session_start, max(moment) AS session_end, count(*) AS actions
    FROM (
        SELECT *,
            count(*) FILTER (after_pause) OVER (PARTITION BY address ORDER BY moment) AS pauses
        FROM paused
    ) GROUP BY address, pauses"""

USDN_ADOPTION_FUNNEL = f"""
    WITH arrived AS (
        SELECT receiver AS address, min({UTC_TIME}) AS arrived_at FROM {settled("cctp_transactions")}
        WHERE dst_domain = '4' AND token_denom = 'uusdc' AND receiver IS NOT NULL
            AND {UTC_DATE} >= '2025-03-01'
        GROUP BY ALL
    ), swapped AS (
        SELECT *, (
            SELECT min({UTC_TIME}) FROM {settled("swaps")}
            WHERE token_denom_in = 'uusdc' AND token_denom_out = 'uusdn'
                AND sender = address AND {UTC_TIME} > arrived_at
        ) AS swapped_at FROM arrived
    ), locked AS (
        SELECT *, (
            SELECT min({UTC_TIME}) FROM {settled("tx_messages")}
            WHERE {IS_LOCK} AND {scalar("message", "$.signer")} = address AND {UTC_TIME} > swapped_at
        ) AS locked_at FROM swapped
    )
    SELECT *, list_count([arrived_at, swapped_at, locked_at])::INTEGER AS steps_done FROM locked"""
