"""Declared schemas of the raw tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()
_AMOUNT = DecimalType(38, 0)

_BLOCK_FIELDS = {"block_height": _LONG, "block_timestamp": _TIME}
_TRANSACTION_FIELDS = {"tx_id": _TEXT, **_BLOCK_FIELDS}
_MESSAGE_FIELDS = {**_TRANSACTION_FIELDS, "message_index": _INT}
_ATTRIBUTE_FIELDS = {
    "event_index": _INT,
    "attribute_index": _INT,
    "event_type": _TEXT,
    "attribute_key": _TEXT,
    "attribute_value": _TEXT,
}
_TRANSFER_FIELDS = {
    "token_denom": _TEXT,
    "token_amount": _AMOUNT,
    "sender": _TEXT,
    "receiver": _TEXT,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "chain_transactions": _schema(
        **_TRANSACTION_FIELDS, tx_code=_INT, ingested_at=_TIME
    ),
    "message_events": _schema(
        **_TRANSACTION_FIELDS, **_ATTRIBUTE_FIELDS, ingested_at=_TIME
    ),
    "block_events": _schema(**_BLOCK_FIELDS, **_ATTRIBUTE_FIELDS, ingested_at=_TIME),
    "tx_messages": _schema(
        **_MESSAGE_FIELDS, message_type=_TEXT, message=_TEXT, ingested_at=_TIME
    ),
    "bridge_transfers": _schema(
        **_MESSAGE_FIELDS, protocol=_TEXT, **_TRANSFER_FIELDS, ingested_at=_TIME
    ),
    "cctp_transactions": _schema(
        **_MESSAGE_FIELDS,
        src_domain=_TEXT,
        dst_domain=_TEXT,
        **_TRANSFER_FIELDS,
        ingested_at=_TIME,
    ),
    "swaps": _schema(
        **_MESSAGE_FIELDS,
        sender=_TEXT,
        token_denom_in=_TEXT,
        token_denom_out=_TEXT,
        token_amount_in=_AMOUNT,
        token_amount_out=_AMOUNT,
        ingested_at=_TIME,
    ),
    "evm_transactions": _schema(
        block_number=_LONG,
        block_date=DateType(),
        block_timestamp=_TIME,
        tx_index=_INT,
        ingested_at=_TIME,
    ),
    "tx_positions": _schema(
        **_TRANSACTION_FIELDS, tx_position=_LONG, ingested_at=_TIME
    ),
    "address_labels": _schema(address=_TEXT, kind=_TEXT),
}

# Transaction-level fact tables, all home-chain tables, and all tables populated by the indexer.
FACT_TABLES = (
    "message_events",
    "tx_messages",
    "bridge_transfers",
    "cctp_transactions",
    "swaps",
)
HOME_CHAIN_TABLES = ("chain_transactions", "block_events", *FACT_TABLES)
INDEXED_TABLES = (*HOME_CHAIN_TABLES, "evm_transactions")

# Deduplication keys: rows of a table that match on these columns are duplicates.
MESSAGE_KEY = ("tx_id", "block_height", "message_index")
ATTRIBUTE_KEY = ("tx_id", "block_height", "event_index", "attribute_index")

# Sort key for the assumed chronological order of messages, transfers and swaps.
MESSAGE_ORDER = ("block_timestamp", "block_height", "tx_id", "message_index")
