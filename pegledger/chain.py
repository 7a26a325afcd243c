"""Chain identifiers and dates, exactly as the indexer writes them."""

from datetime import date

# Token denoms. Outbound cross-domain transfers identify USDC by a hash instead.
USDC_DENOM = "uusdc"
USDN_DENOM = "uusdn"
USDC_OUTBOUND_DENOM = "487039debedbf32d260137b0a6f66b90962bec777250910d253781de326a716d"
STABLECOIN_DENOMS = (USDC_DENOM, USDN_DENOM)

# The chain's CCTP domain ID and its address prefix, without and with the separator.
HOME_DOMAIN = "4"
NATIVE_PREFIX = "home"
ACCOUNT_PREFIX = "home1"

# Event types. A chain upgrade renamed the USDC events: the old name comes first.
USDC_MINT_EVENTS = (
    "home.fiattokenfactory.MsgMint",
    "circle.fiattokenfactory.v1.MsgMint",
)
USDC_BURN_EVENTS = (
    "home.fiattokenfactory.MsgBurn",
    "circle.fiattokenfactory.v1.MsgBurn",
)
USDN_MINT_EVENT = "home.dollar.portal.v1.MTokenReceived"
USDN_BURN_EVENT = "home.dollar.portal.v1.USDNTokenSent"
USDN_YIELD_EVENT = "home.dollar.v1.IndexUpdated"
CCTP_INBOUND_EVENT = "circle.cctp.v1.MintAndWithdraw"
COIN_RECEIVED_EVENT = "coin_received"
COIN_SPENT_EVENT = "coin_spent"

# Message types.
SEND_MESSAGE = "/cosmos.bank.v1beta1.MsgSend"
USDC_ISSUER_MESSAGES = (
    "/home.fiattokenfactory.MsgMint",
    "/home.fiattokenfactory.MsgBurn",
)
PORTAL_TRANSFER_MESSAGE = "/home.dollar.portal.v1.MsgTransfer"
CLAIM_YIELD_MESSAGE = "/home.dollar.v1.MsgClaimYield"
LOCK_MESSAGE = "/home.dollar.vaults.v1.MsgLock"
UNLOCK_MESSAGE = "/home.dollar.vaults.v1.MsgUnlock"
VAULT_MESSAGES = (LOCK_MESSAGE, UNLOCK_MESSAGE)

# Report start dates (UTC). The CCTP table has complete inbound transfers only from the cutover
# date; earlier ones are read from the event log.
USDC_LAUNCH = date(2023, 11, 17)
CCTP_CUT_OVER = date(2024, 11, 1)
USDN_LAUNCH = date(2025, 3, 1)
USDN_TRADING_START = date(2025, 3, 5)
