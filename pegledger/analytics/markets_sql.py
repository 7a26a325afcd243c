"""DuckDB SQL equivalents of the USDN price analyses."""

from pegledger.analytics.transfers_sql import TOKEN_TRANSFERS
from pegledger.plain_sql import MESSAGE_KEY, UTC_TIME, settled

TRADES = f"""
    SELECT {UTC_TIME} AS moment,
        row_number() OVER (ORDER BY block_timestamp, block_height, tx_id, message_index) AS place,
        if(token_denom_in = 'uusdc', token_amount_in, token_amount_out) AS usdc,
        if(token_denom_in = 'uusdn', token_amount_in, token_amount_out) AS usdn,
        usdc::DOUBLE / usdn::DOUBLE AS price
    FROM {settled("swaps")}
    WHERE list_sort([token_denom_in, token_denom_out]) = ['uusdc', 'uusdn']
        AND token_amount_in > 0 AND token_amount_out > 0"""

SWAP_PRICE_CANDLES = f"""
    SELECT date_trunc('hour', moment) AS hour_start, count(*) AS trades,
        arg_min(price, place) AS open_price, max(price) AS high_price, min(price) AS low_price,
        arg_max(price, place) AS close_price, sum(usdn) AS usdn_volume,
        sum(usdc)::DOUBLE / sum(usdn)::DOUBLE AS vwap
    FROM ({TRADES}) GROUP BY ALL"""

USDN_TRANSFERS_AT_MARKET_RATE = f"""
    SELECT channel, {MESSAGE_KEY}, coin_index, block_timestamp, amount, moment AS priced_at, price,
        amount::DOUBLE * price / 1e6 AS usdc_value
    FROM (FROM ({TOKEN_TRANSFERS}) WHERE denom = 'uusdn')
    ASOF LEFT JOIN (SELECT moment, arg_max(price, place) AS price FROM ({TRADES}) GROUP BY ALL)
        ON block_timestamp >= moment"""
