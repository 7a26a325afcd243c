"""DuckDB SQL equivalents of the vault reports."""

from pegledger.plain_sql import (
    IS_LOCK,
    IS_VAULT,
    MESSAGE_KEY,
    UTC_TIME,
    scalar,
    settled,
    string,
    units,
)

VAULT_ACTIONS = f"""
    SELECT {MESSAGE_KEY}, {UTC_TIME} AS moment, {IS_LOCK} AS is_lock,
        {string("message", "$.signer")} AS signer, {units(scalar("message", "$.amount"))} AS amount
    FROM {settled("tx_messages")} WHERE {IS_VAULT} AND signer IS NOT NULL AND amount > 0"""

VAULT_LOCKED_DAILY = f"""
    SELECT *, sum(locked - unlocked) OVER (ORDER BY date) AS total_locked
    FROM (
        SELECT moment::DATE AS date, sum(if(is_lock, amount, 0)) AS locked,
            sum(if(is_lock, 0, amount)) AS unlocked, count(DISTINCT signer) AS signers
        FROM ({VAULT_ACTIONS}) GROUP BY ALL
    )"""

VAULT_LOT_MATCHING = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER own AS seq, sum(amount) OVER own AS high, high - amount AS low
        FROM ({VAULT_ACTIONS})
        WINDOW own AS (
            PARTITION BY signer, is_lock ORDER BY moment, block_height, tx_id, message_index
        )
    ), released AS (
        SELECT l.signer, l.seq AS lock_seq, u.seq AS unlock_seq,
            least(l.high, u.high) - greatest(l.low, u.low) AS amount,
            l.moment AS locked_at, u.moment AS unlocked_at
        FROM numbered l JOIN numbered u ON l.signer = u.signer AND l.low < u.high AND u.low < l.high
        WHERE l.is_lock AND NOT u.is_lock
    )
    FROM released
    UNION ALL
    SELECT l.signer, l.seq, 0, l.amount - coalesce(sum(r.amount), 0) AS still_open, l.moment, NULL
    FROM numbered l LEFT JOIN released r ON r.signer = l.signer AND r.lock_seq = l.seq
    WHERE l.is_lock GROUP BY l.signer, l.seq, l.amount, l.moment HAVING still_open > 0"""
