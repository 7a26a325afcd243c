"""USDC and USDN definitions. Adding a token only requires a similar definition.

The USDC and USDN rules look alike but differ intentionally, to keep each series consistent with
its published history. Differences that affect results are noted inline.
"""

from dataclasses import dataclass, replace
from datetime import date

from pegledger import chain
from pegledger.chain import CCTP_CUT_OVER, USDC_DENOM, USDC_OUTBOUND_DENOM, USDN_DENOM
from pegledger.operators.outcomes import TX_ID_KEY, TX_HEIGHT_KEY
from pegledger.tokens.activity import (
    BridgeParty,
    CctpParty,
    EventAddress,
    SendParty,
    Signer,
    Swapper,
)
from pegledger.tokens.flows import (
    AmountRule,
    BridgeAmounts,
    CctpAmounts,
    EventAmounts,
    AmountFormat,
    MessageAmounts,
    SendAmounts,
    SwapAmounts,
)
from pegledger.tokens.rules import Rule


@dataclass(frozen=True, kw_only=True)
class SupplyFlow(EventAmounts):
    """Events that increase (`sign` 1) or decrease (-1) supply. `name` is their staging table."""

    measure: str
    sign: int = 1


@dataclass(frozen=True, kw_only=True)
class Token:
    """The rules and settings that define a token's reports."""

    symbol: str
    denom: str
    ledger_name: str
    supply: tuple[SupplyFlow, ...]
    volume_since: date
    channels: dict[str, tuple[AmountRule, ...]]
    users_since: date
    activity: tuple[Rule, ...]
    native_users_only: bool

    @property
    def volume_rules(self) -> list[AmountRule]:
        """The rules for all volume channels, with start dates clamped to `volume_since`."""
        rules = (rule for channel in self.channels.values() for rule in channel)
        return [_clamp_start_date(self.volume_since, rule) for rule in rules]

    @property
    def activity_rules(self) -> list[Rule]:
        """The user activity rules, with start dates clamped to `users_since`."""
        return [_clamp_start_date(self.users_since, rule) for rule in self.activity]


def _clamp_start_date[AnyRule: Rule](start: date, rule: AnyRule) -> AnyRule:
    return replace(rule, since=max(start, rule.since or start))


USDC = Token(
    symbol="usdc",
    denom=USDC_DENOM,
    ledger_name="usdc_circulating_supply_daily",
    # Supply is not filtered by start date, transaction outcome or denom.
    supply=(
        SupplyFlow(
            name="usdc_daily_mints",
            measure="minted",
            source="message_events",
            event_types=chain.USDC_MINT_EVENTS,
            form=AmountFormat.JSON,
        ),
        SupplyFlow(
            name="usdc_daily_burns",
            measure="burned",
            sign=-1,
            source="message_events",
            event_types=chain.USDC_BURN_EVENTS,
            form=AmountFormat.JSON,
        ),
    ),
    volume_since=chain.USDC_LAUNCH,
    channels={
        "cctp": (
            CctpAmounts(
                name="current",
                inbound_denom=USDC_DENOM,
                outbound_denom=USDC_OUTBOUND_DENOM,
                since=CCTP_CUT_OVER,
                success=TX_ID_KEY,
            ),
            EventAmounts(
                name="legacy_in",
                source="message_events",
                event_types=(chain.CCTP_INBOUND_EVENT,),
                form=AmountFormat.DIGITS,
                until=CCTP_CUT_OVER,
                success=TX_ID_KEY,
            ),
            CctpAmounts(
                name="legacy_out",
                outbound_denom=USDC_OUTBOUND_DENOM,
                until=CCTP_CUT_OVER,
                success=TX_ID_KEY,
            ),
        ),
        "ibc": (
            BridgeAmounts(
                name="ibc",
                denom=USDC_DENOM,
                protocol="ibc",
                native_end=True,
                success=TX_ID_KEY,
            ),
        ),
        "swap": (SwapAmounts(name="swap", denom=USDC_DENOM, success=TX_ID_KEY),),
        "send": (
            SendAmounts(
                name="send",
                denom=USDC_DENOM,
                between_natives=True,
                strict_shape=True,
                success=TX_ID_KEY,
            ),
        ),
    },
    users_since=chain.USDC_LAUNCH,
    native_users_only=True,
    activity=(
        BridgeParty(
            name="bridge_sender", denom=USDC_DENOM, party="sender", success=TX_ID_KEY
        ),
        BridgeParty(
            name="bridge_receiver",
            denom=USDC_DENOM,
            party="receiver",
            success=TX_ID_KEY,
        ),
        CctpParty(name="cctp_in", denom=USDC_DENOM, inbound=True, success=TX_ID_KEY),
        CctpParty(
            name="cctp_out", denom=USDC_OUTBOUND_DENOM, inbound=False, success=TX_ID_KEY
        ),
        # Issuers are counted only for the pre-upgrade message types.
        Signer(
            name="mint_burn",
            message_types=chain.USDC_ISSUER_MESSAGES,
            success=TX_ID_KEY,
        ),
        # Only the sender counts as a user, and only the first coin is checked.
        SendParty(
            name="send",
            denom=USDC_DENOM,
            party="from_address",
            first_coin_only=True,
            success=TX_ID_KEY,
        ),
        Swapper(name="swap", denom=USDC_DENOM, success=TX_ID_KEY),
    ),
)

USDN = Token(
    symbol="usdn",
    denom=USDN_DENOM,
    ledger_name="usdn_circulating_supply",
    supply=(
        SupplyFlow(
            name="usdn_daily_mints",
            measure="minted",
            source="block_events",
            event_types=(chain.USDN_MINT_EVENT,),
            since=chain.USDN_LAUNCH,
        ),
        SupplyFlow(
            name="usdn_daily_burns",
            measure="burned",
            sign=-1,
            source="message_events",
            event_types=(chain.USDN_BURN_EVENT,),
            since=chain.USDN_LAUNCH,
        ),
        SupplyFlow(
            name="usdn_daily_yields",
            measure="yield",
            source="block_events",
            event_types=(chain.USDN_YIELD_EVENT,),
            key="yield_accrued",
            since=chain.USDN_LAUNCH,
        ),
    ),
    volume_since=chain.USDN_TRADING_START,
    # Volume is gross: burns, unlocks and self-transfers all add to it.
    channels={
        # Swap volume uses the input amount, even if the input is another token.
        "swap": (
            SwapAmounts(
                name="swap", denom=USDN_DENOM, own_leg=False, success=TX_ID_KEY
            ),
        ),
        "mint": (
            EventAmounts(
                name="mint", source="block_events", event_types=(chain.USDN_MINT_EVENT,)
            ),
        ),
        "burn": (
            EventAmounts(
                name="burn",
                source="message_events",
                event_types=(chain.USDN_BURN_EVENT,),
            ),
        ),
        "vault": (
            MessageAmounts(
                name="vault", message_types=chain.VAULT_MESSAGES, success=TX_ID_KEY
            ),
        ),
        "send": (SendAmounts(name="send", denom=USDN_DENOM, success=TX_ID_KEY),),
        "bridge": (BridgeAmounts(name="bridge", denom=USDN_DENOM, success=TX_ID_KEY),),
    },
    users_since=chain.USDN_LAUNCH,
    native_users_only=False,
    # Bridge transfers and swaps count as user activity even if the transaction failed.
    activity=(
        BridgeParty(name="bridge_sender", denom=USDN_DENOM, party="sender"),
        BridgeParty(name="bridge_receiver", denom=USDN_DENOM, party="receiver"),
        Swapper(name="swap", denom=USDN_DENOM),
        EventAddress(
            name="portal",
            source="block_events",
            event_type=chain.USDN_MINT_EVENT,
            key="recipient",
        ),
        Signer(
            name="signer",
            message_types=(
                chain.PORTAL_TRANSFER_MESSAGE,
                *chain.VAULT_MESSAGES,
                chain.CLAIM_YIELD_MESSAGE,
            ),
            success=TX_HEIGHT_KEY,
        ),
        SendParty(
            name="send_from",
            denom=USDN_DENOM,
            party="from_address",
            success=TX_HEIGHT_KEY,
        ),
        SendParty(
            name="send_to", denom=USDN_DENOM, party="to_address", success=TX_HEIGHT_KEY
        ),
    ),
)

STABLECOINS = (USDC, USDN)
