"""Column expressions for selecting a token's rows and amounts from events, swaps and transfers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from pegledger import chain
from pegledger.functions import ColumnOrName, as_column


def is_attribute(event_types: Iterable[str], key: str) -> Column:
    """Check whether an event-log row has one of `event_types` and the attribute `key`."""
    return col("event_type").isin(*event_types) & (col("attribute_key") == key)


def home_denom(denom: ColumnOrName) -> Column:
    """Normalize a cross-domain transfer's denom to its home-chain name."""
    denom = as_column(denom)
    return when(denom == chain.USDC_OUTBOUND_DENOM, chain.USDC_DENOM).otherwise(denom)


def swap_involves_denom(denom: str) -> Column:
    """Check whether `denom` is the input or output of a swap."""
    return (col("token_denom_in") == denom) | (col("token_denom_out") == denom)


def is_swap_pair(denom_in: str, denom_out: str) -> Column:
    """Check whether a swap exchanges `denom_in` for `denom_out`."""
    return (col("token_denom_in") == denom_in) & (col("token_denom_out") == denom_out)


def swap_leg_amount(denom: str) -> Column:
    """Return the amount of `denom` in a swap, using the input amount if both legs match."""
    return when(col("token_denom_in") == denom, col("token_amount_in")).when(
        col("token_denom_out") == denom, col("token_amount_out")
    )
