"""Shared DuckDB SQL fragments for the `*_sql` modules.

Those modules are reference implementations in simple SQL, with ordinary joins and no tuning for
scale. They share no code with the Spark jobs, and the tests assert that both return the same rows.
"""

STABLECOINS = "('uusdc', 'uusdn')"
OUTBOUND_USDC = "'487039debedbf32d260137b0a6f66b90962bec777250910d253781de326a716d'"
IS_SEND = "message_type = '/cosmos.bank.v1beta1.MsgSend'"
IS_LOCK = "message_type = '/home.dollar.vaults.v1.MsgLock'"
IS_VAULT = f"({IS_LOCK} OR message_type = '/home.dollar.vaults.v1.MsgUnlock')"
UNQUOTED_VALUE = """replace(attribute_value, '"', '')"""
MESSAGE_KEY = "tx_id, block_height, message_index"


def to_utc(column: str = "block_timestamp") -> str:
    """Convert a zoned timestamp to a naive UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({column}))"


UTC_TIME = to_utc()
UTC_DATE = f"{UTC_TIME}::DATE"


def truncate_date(period: str, date_expr: str = UTC_DATE) -> str:
    """Truncate a date to the first day of its week or month."""
    return f"date_trunc('{period}', {date_expr})::DATE"


def matches_attribute(key: str, *event_types: str) -> str:
    """Build a predicate matching the attribute key and any of the given event types."""
    return f"(attribute_key = '{key}' AND event_type IN ({', '.join(map(repr, event_types))}))"


USDC_MINT = matches_attribute(
    "amount", "home.fiattokenfactory.MsgMint", "circle.fiattokenfactory.v1.MsgMint"
)
USDC_BURN = matches_attribute(
    "amount", "home.fiattokenfactory.MsgBurn", "circle.fiattokenfactory.v1.MsgBurn"
)
USDN_MINT = matches_attribute("amount", "home.dollar.portal.v1.MTokenReceived")
USDN_RECIPIENT = matches_attribute("recipient", "home.dollar.portal.v1.MTokenReceived")
USDN_BURN = matches_attribute("amount", "home.dollar.portal.v1.USDNTokenSent")
USDN_YIELD = matches_attribute("yield_accrued", "home.dollar.v1.IndexUpdated")
CCTP_INBOUND = matches_attribute("amount", "circle.cctp.v1.MintAndWithdraw")


def json_type(json_expr: str, path: str) -> str:
    """Return a field's JSON type, or null if the field is missing or the JSON is invalid."""
    return f"json_type({_valid_json_or_null(json_expr)}, '{path}')"


def scalar(json_expr: str, path: str) -> str:
    """Extract a scalar JSON field as text, or null for arrays and objects."""
    return f"if({json_type(json_expr, path)} NOT IN ('ARRAY', 'OBJECT'), {_extract_json_field(json_expr, path)}, NULL)"


def string(json_expr: str, path: str) -> str:
    """Extract a JSON string field, or null for any other type."""
    return f"if({json_type(json_expr, path)} = 'VARCHAR', {_extract_json_field(json_expr, path)}, NULL)"


def elements(json_expr: str, path: str) -> str:
    """Extract the elements of a JSON array as a list."""
    return f"json_extract({_valid_json_or_null(json_expr)}, '{path}[*]')"


def units(expr: str) -> str:
    """Parse a string of 1 to 30 digits as a decimal, or null if it does not match."""
    return (
        f"if(regexp_full_match({expr}, '[0-9]{{1,30}}'), {expr}, NULL)::DECIMAL(38, 0)"
    )


def number(expr: str) -> str:
    """Cast a numeric string to a decimal, or null if the cast fails."""
    return f"TRY_CAST({expr} AS DECIMAL(38, 6))"


def tokens(micro_units: str) -> str:
    """Convert micro-units to tokens."""
    return f"({micro_units})::DOUBLE / 1e6"


def join_successful_transactions(table: str, on: str = "tx_id") -> str:
    """Select a table's rows, once per matching successful transaction row."""
    return f"""(
        SELECT fact.* FROM {table} AS fact JOIN chain_transactions USING ({on}) WHERE tx_code = 0
    )"""


IS_SETTLED = """((tx_id, block_height) IN (
    SELECT (tx_id, block_height) FROM chain_transactions WHERE tx_code = 0
))"""


def settled(table: str) -> str:
    """Select a table's distinct rows that succeeded at their own block height."""
    return f"(SELECT DISTINCT * FROM {table} WHERE {IS_SETTLED})"


def as_of(run_time: str | None, query: str) -> str:
    """Restrict a query to source rows ingested at or before `run_time`, if given."""
    tables = (
        "chain_transactions message_events block_events tx_messages bridge_transfers"
        " cctp_transactions swaps evm_transactions"
    )
    ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE {to_utc('ingested_at')} <= '{run_time}')"
        for name in tables.split()
        if name in query
    )
    return f"WITH {ctes} FROM ({query})" if run_time else query


def _valid_json_or_null(json_expr: str) -> str:
    return f"if(json_valid({json_expr}), {json_expr}, NULL)"


def _extract_json_field(json_expr: str, path: str) -> str:
    return f"json_extract_string({_valid_json_or_null(json_expr)}, '{path}')"
