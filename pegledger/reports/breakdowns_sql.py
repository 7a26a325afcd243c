"""DuckDB SQL implementations of the per-rule breakdowns."""

from pegledger.plain_sql import (
    CCTP_INBOUND,
    UTC_DATE,
    IS_SEND,
    IS_VAULT,
    OUTBOUND_USDC,
    UNQUOTED_VALUE,
    USDN_BURN,
    USDN_MINT,
    USDN_RECIPIENT,
    join_successful_transactions,
    elements,
    number,
    scalar,
    tokens,
)


def _volume(relation: str, amount: str, start_date: str, condition: str) -> str:
    return f"""
        SELECT {UTC_DATE} AS date, {tokens(f"sum({amount})")} AS volume
        FROM {relation} WHERE {UTC_DATE} >= '{start_date}' AND ({condition}) GROUP BY ALL"""


def _activity_query(
    relation: str, address: str, start_date: str, condition: str
) -> str:
    return f"""
        SELECT {UTC_DATE} AS activity_date, {address} AS user_address, count(*) AS occurrences
        FROM {relation} WHERE {UTC_DATE} >= '{start_date}' AND ({condition}) GROUP BY ALL"""


def _unnest_coins(messages: str) -> str:
    coins = elements("message", "$.amount")
    return f"(SELECT *, unnest({coins}) AS coin FROM {messages} WHERE {IS_SEND})"


_USDC_START = "2023-11-17"
_CUT_OVER = "2024-11-01"
_USDN_USERS_START = "2025-03-01"
_USDN_VOLUME_START = "2025-03-05"

_BRIDGED = join_successful_transactions("bridge_transfers")
_CROSSED = join_successful_transactions("cctp_transactions")
_SWAPPED = join_successful_transactions("swaps")
_MESSAGES = join_successful_transactions("tx_messages")
_MESSAGES_AT_HEIGHT = join_successful_transactions("tx_messages", "tx_id, block_height")

_IS_INBOUND_USDC = "(dst_domain = '4' AND token_denom = 'uusdc')"
_IS_OUTBOUND_USDC = f"(src_domain = '4' AND token_denom = {OUTBOUND_USDC})"
_FROM = scalar("message", "$.from_address")
_TO = scalar("message", "$.to_address")
_SIGNER = scalar("message", "$.signer")
_COIN_DENOM = scalar("coin", "$.denom")
_COIN_AMOUNT = number(scalar("coin", "$.amount"))
_IS_USDC_SWAP = "'uusdc' IN (token_denom_in, token_denom_out)"
_IS_USDN_SWAP = "'uusdn' IN (token_denom_in, token_denom_out)"

USDC_CURRENT_CCTP_VOLUME = _volume(
    _CROSSED,
    "token_amount",
    _CUT_OVER,
    f"src_domain <> dst_domain AND ({_IS_INBOUND_USDC} OR {_IS_OUTBOUND_USDC})",
)
USDC_LEGACY_CCTP_INFLOW = _volume(
    join_successful_transactions("message_events"),
    number(UNQUOTED_VALUE),
    _USDC_START,
    f"{UTC_DATE} < '{_CUT_OVER}' AND {CCTP_INBOUND} AND regexp_full_match({UNQUOTED_VALUE}, '[0-9]+')",
)
USDC_LEGACY_CCTP_OUTFLOW = _volume(
    _CROSSED,
    "token_amount",
    _USDC_START,
    f"{UTC_DATE} < '{_CUT_OVER}' AND src_domain <> dst_domain AND {_IS_OUTBOUND_USDC}",
)
USDC_IBC_VOLUME = _volume(
    _BRIDGED,
    "token_amount",
    _USDC_START,
    "token_denom = 'uusdc' AND protocol = 'ibc' AND sender <> receiver"
    " AND (starts_with(sender, 'home') OR starts_with(receiver, 'home'))",
)
USDC_SWAP_VOLUME = _volume(
    _SWAPPED,
    "if(token_denom_in = 'uusdc', token_amount_in, token_amount_out)",
    _USDC_START,
    _IS_USDC_SWAP,
)
USDC_SEND_VOLUME = _volume(
    _unnest_coins(_MESSAGES),
    _COIN_AMOUNT,
    _USDC_START,
    f"{_COIN_DENOM} = 'uusdc' AND {_FROM} <> {_TO}"
    f" AND starts_with({_FROM}, 'home') AND starts_with({_TO}, 'home')",
)

USDN_SWAP_VOLUME = _volume(
    _SWAPPED, "token_amount_in", _USDN_VOLUME_START, _IS_USDN_SWAP
)
USDN_MINT_VOLUME = _volume(
    "block_events", number(UNQUOTED_VALUE), _USDN_VOLUME_START, USDN_MINT
)
USDN_BURN_VOLUME = _volume(
    "message_events", number(UNQUOTED_VALUE), _USDN_VOLUME_START, USDN_BURN
)
USDN_VAULT_VOLUME = _volume(
    _MESSAGES, number(scalar("message", "$.amount")), _USDN_VOLUME_START, IS_VAULT
)
USDN_SEND_VOLUME = _volume(
    _unnest_coins(_MESSAGES),
    _COIN_AMOUNT,
    _USDN_VOLUME_START,
    f"{_COIN_DENOM} = 'uusdn'",
)
USDN_BRIDGE_VOLUME = _volume(
    _BRIDGED, "token_amount", _USDN_VOLUME_START, "token_denom = 'uusdn'"
)

USDC_BRIDGE_SENDERS = _activity_query(
    _BRIDGED,
    "sender",
    _USDC_START,
    "token_denom = 'uusdc' AND starts_with(sender, 'home')",
)
USDC_BRIDGE_RECEIVERS = _activity_query(
    _BRIDGED,
    "receiver",
    _USDC_START,
    "token_denom = 'uusdc' AND starts_with(receiver, 'home')",
)
USDC_CCTP_RECEIVERS = _activity_query(
    _CROSSED, "receiver", _USDC_START, f"{_IS_INBOUND_USDC} AND receiver IS NOT NULL"
)
USDC_CCTP_SENDERS = _activity_query(
    _CROSSED, "sender", _USDC_START, f"{_IS_OUTBOUND_USDC} AND sender IS NOT NULL"
)
USDC_ISSUERS = _activity_query(
    _MESSAGES,
    _SIGNER,
    _USDC_START,
    "message_type IN ('/home.fiattokenfactory.MsgMint', '/home.fiattokenfactory.MsgBurn')",
)
USDC_SENDERS = _activity_query(
    _MESSAGES,
    _FROM,
    _USDC_START,
    f"{IS_SEND} AND {scalar('message', '$.amount[0].denom')} = 'uusdc'",
)
USDC_SWAPPERS = _activity_query(
    _SWAPPED, "sender", _USDC_START, f"{_IS_USDC_SWAP} AND starts_with(sender, 'home')"
)

USDN_BRIDGE_SENDERS = _activity_query(
    "bridge_transfers",
    "sender",
    _USDN_USERS_START,
    "token_denom = 'uusdn' AND sender IS NOT NULL",
)
USDN_BRIDGE_RECEIVERS = _activity_query(
    "bridge_transfers",
    "receiver",
    _USDN_USERS_START,
    "token_denom = 'uusdn' AND receiver IS NOT NULL",
)
USDN_SWAPPERS = _activity_query(
    "swaps", "sender", _USDN_USERS_START, f"{_IS_USDN_SWAP} AND sender IS NOT NULL"
)
USDN_PORTAL_RECIPIENTS = _activity_query(
    "block_events", UNQUOTED_VALUE, _USDN_USERS_START, USDN_RECIPIENT
)
USDN_SIGNERS = _activity_query(
    _MESSAGES_AT_HEIGHT,
    _SIGNER,
    _USDN_USERS_START,
    f"{IS_VAULT} OR message_type IN"
    " ('/home.dollar.portal.v1.MsgTransfer', '/home.dollar.v1.MsgClaimYield')",
)
USDN_SENDERS = _activity_query(
    _unnest_coins(_MESSAGES_AT_HEIGHT),
    _FROM,
    _USDN_USERS_START,
    f"{_COIN_DENOM} = 'uusdn'",
)
USDN_RECEIVERS = _activity_query(
    _unnest_coins(_MESSAGES_AT_HEIGHT),
    _TO,
    _USDN_USERS_START,
    f"{_COIN_DENOM} = 'uusdn'",
)


def _union_with_source(**queries_by_source: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{source}' AS source FROM ({query})"
        for source, queries in queries_by_source.items()
        for query in queries
    )


_USDC_RULES = _union_with_source(
    bridge_transfers=[USDC_BRIDGE_SENDERS, USDC_BRIDGE_RECEIVERS],
    cctp_transactions=[USDC_CCTP_RECEIVERS, USDC_CCTP_SENDERS],
    tx_messages=[USDC_ISSUERS, USDC_SENDERS],
    swaps=[USDC_SWAPPERS],
)
_USDN_RULES = _union_with_source(
    bridge_transfers=[USDN_BRIDGE_SENDERS, USDN_BRIDGE_RECEIVERS],
    swaps=[USDN_SWAPPERS],
    block_events=[USDN_PORTAL_RECIPIENTS],
    tx_messages=[USDN_SIGNERS, USDN_SENDERS, USDN_RECEIVERS],
)
USDC_ACTIVITY = f"FROM ({_USDC_RULES}) WHERE starts_with(user_address, 'home')"
USDN_ACTIVITY = f"FROM ({_USDN_RULES}) WHERE user_address IS NOT NULL"
