"""DuckDB SQL equivalents of the row filters."""

from pegledger.plain_sql import (
    CCTP_INBOUND,
    UTC_DATE,
    OUTBOUND_USDC,
    UTC_TIME,
    UNQUOTED_VALUE,
    USDC_MINT,
    to_utc,
)


def _filter_sql(table: str, condition: str) -> str:
    return f"""
        SELECT * REPLACE ({UTC_TIME} AS block_timestamp, {to_utc("ingested_at")} AS ingested_at)
        FROM {table} WHERE {condition}"""


RAW_TABLE = _filter_sql("bridge_transfers", "true")
HOME_DOMAIN_TRANSFERS = _filter_sql(
    "cctp_transactions",
    f"'4' = CASE token_denom WHEN 'uusdc' THEN dst_domain WHEN {OUTBOUND_USDC} THEN src_domain END",
)
USDC_MINT_EVENTS = _filter_sql("message_events", USDC_MINT)
TRANSFERS_BETWEEN_PARTIES = _filter_sql("bridge_transfers", "sender <> receiver")
SWAPS_WITH_SENDER = _filter_sql("swaps", "sender IS NOT NULL")
TRANSACTIONS_WITHOUT_CODE = _filter_sql("chain_transactions", "tx_code IS NULL")
TRANSFERS_WITH_NATIVE_PARTY = _filter_sql(
    "bridge_transfers", "'home' IN (sender[:4], receiver[:4])"
)
LEGACY_CCTP_TRANSFERS = _filter_sql(
    "cctp_transactions", f"{UTC_DATE} BETWEEN '2023-11-17' AND '2024-10-31'"
)
EVM_TRANSACTIONS_IN_LOOKBACK = _filter_sql(
    "evm_transactions", "block_date >= '2025-06-30'"
)
READABLE_CCTP_EVENTS = _filter_sql(
    "message_events",
    f"{CCTP_INBOUND} AND regexp_full_match({UNQUOTED_VALUE}, '[0-9]+')",
)
