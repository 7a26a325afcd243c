"""Rules that extract active user addresses from raw rows."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from pegledger import chain
from pegledger.functions.addresses import enters_home_domain, leaves_home_domain
from pegledger.functions.amounts import unquote
from pegledger.functions.denoms import is_attribute, swap_involves_denom
from pegledger.functions.json import BODY, json_scalar, json_text
from pegledger.tokens.rules import COIN, Rule


@dataclass(frozen=True, kw_only=True)
class BridgeParty(Rule):
    """Extracts the `sender` or `receiver` of bridge transfers over any protocol."""

    source: str = "bridge_transfers"
    denom: str
    party: str

    def takes(self) -> Column:
        return col("token_denom") == self.denom

    def value(self) -> Column:
        return col(self.party)


@dataclass(frozen=True, kw_only=True)
class CctpParty(Rule):
    """Extracts the home-chain address of either inbound or outbound CCTP transfers."""

    source: str = "cctp_transactions"
    denom: str
    inbound: bool

    def takes(self) -> Column:
        return (
            enters_home_domain(self.denom)
            if self.inbound
            else leaves_home_domain(self.denom)
        )

    def value(self) -> Column:
        return col("receiver" if self.inbound else "sender")


@dataclass(frozen=True, kw_only=True)
class Swapper(Rule):
    """Extracts the sender of swaps with `denom` on either side."""

    source: str = "swaps"
    denom: str

    def takes(self) -> Column:
        return swap_involves_denom(self.denom)

    def value(self) -> Column:
        return col("sender")


@dataclass(frozen=True, kw_only=True)
class EventAddress(Rule):
    """Extracts the address from one attribute of the given event type."""

    event_type: str
    key: str

    def takes(self) -> Column:
        return is_attribute([self.event_type], self.key)

    def value(self) -> Column:
        return unquote("attribute_value")


@dataclass(frozen=True, kw_only=True)
class Signer(Rule):
    """Extracts the signer from messages of the given types."""

    source: str = "tx_messages"
    message_types: tuple[str, ...]

    def takes(self) -> Column:
        return col("message_type").isin(*self.message_types)

    def value(self) -> Column:
        return json_scalar(BODY, "$.signer")


@dataclass(frozen=True, kw_only=True)
class SendParty(Rule):
    """Extracts the `from_address` or `to_address` of bank sends, once per coin matching `denom`."""

    source: str = "tx_messages"
    denom: str
    party: str
    first_coin_only: bool = False

    @property
    def per_coin(self) -> bool:
        return not self.first_coin_only

    def takes(self) -> Column:
        return col("message_type") == chain.SEND_MESSAGE

    def keeps(self) -> Column:
        if self.first_coin_only:
            return json_text(BODY, "$.amount[0].denom") == self.denom
        return json_text(COIN, "$.denom") == self.denom

    def value(self) -> Column:
        return json_scalar(BODY, f"$.{self.party}")
