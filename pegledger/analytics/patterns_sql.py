"""DuckDB SQL equivalents of the transfer pattern analyses, using all-pairs comparisons."""

from pegledger.analytics.transfers_sql import STABLECOIN_TRANSFERS
from pegledger.plain_sql import settled, to_utc

SENDS_BETWEEN_ADDRESSES = f"""
    FROM ({STABLECOIN_TRANSFERS}) WHERE channel = 'send' AND sender <> receiver"""

PASS_THROUGH_TRANSFERS = f"""
    SELECT i.tx_id, i.block_height, i.message_index, {to_utc("i.block_timestamp")} AS block_timestamp,
        i.receiver, i.token_amount AS amount_in,
        o.tx_id AS out_tx_id, {to_utc("o.block_timestamp")} AS out_at, o.token_amount AS amount_out
    FROM {settled("cctp_transactions")} AS i
    LEFT JOIN {settled("bridge_transfers")} AS o
        ON o.sender = i.receiver AND o.token_denom = 'uusdc'
        AND epoch_us(o.block_timestamp) - epoch_us(i.block_timestamp) BETWEEN 0 AND 3600000000
        AND o.token_amount::HUGEINT * 100 >= i.token_amount::HUGEINT * 99
        AND o.token_amount <= i.token_amount
    WHERE i.dst_domain = '4' AND i.token_denom = 'uusdc' AND i.receiver IS NOT NULL
        AND i.token_amount > 0
    QUALIFY row_number() OVER (
        PARTITION BY i.tx_id, i.block_height, i.message_index
        ORDER BY o.block_timestamp, o.block_height, o.tx_id, o.message_index
    ) = 1"""

_FLAGGED_SENDS = f"""
    WITH sent AS MATERIALIZED (FROM ({STABLECOIN_TRANSFERS}) WHERE channel = 'send')
    SELECT *, EXISTS (
        FROM sent AS back
        WHERE back.denom = there.denom AND back.amount = there.amount
            AND back.sender = there.receiver AND back.receiver = there.sender
            AND back.sender <> back.receiver AND back.block_timestamp > there.block_timestamp
            AND back.block_timestamp <= there.block_timestamp + INTERVAL 24 HOURS
    ) AS came_back
    FROM sent AS there"""

ROUND_TRIP_SENDS = f"""
    SELECT denom, sender, receiver, count(*) AS sends,
        count(*) FILTER (came_back) AS returned_sends,
        sum(amount) FILTER (came_back) AS returned_volume
    FROM ({_FLAGGED_SENDS}) GROUP BY ALL HAVING returned_sends > 0"""

ORGANIC_SEND_VOLUME = f"""
    SELECT denom, block_timestamp::DATE AS date, sum(amount) AS gross_volume,
        sum(if(sender = receiver, amount, 0)) AS self_volume,
        sum(if(came_back, amount, 0)) AS returned_volume,
        sum(if(sender = receiver OR came_back, 0, amount)) AS organic_volume,
        organic_volume::DOUBLE / gross_volume::DOUBLE AS organic_share
    FROM ({_FLAGGED_SENDS}) GROUP BY 1, 2"""

UNUSUAL_TRANSFERS = f"""
    SELECT * EXCLUDE (receiver, history_sum), history_sum::DOUBLE / history_count AS history_mean
    FROM (
        SELECT *, count(*) OVER history AS history_count, sum(amount) OVER history AS history_sum
        FROM ({STABLECOIN_TRANSFERS}) WHERE sender IS NOT NULL
        WINDOW history AS (
            PARTITION BY sender, denom ORDER BY block_timestamp
            RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        )
    ) WHERE history_count >= 5 AND amount::HUGEINT * history_count > 10 * history_sum::HUGEINT"""
