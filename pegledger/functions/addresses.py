"""Address and transfer direction expressions. Strings are never trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract, when

from pegledger import chain
from pegledger.functions import ColumnOrName, as_column
from pegledger.functions.amounts import unquote


def is_native(address: ColumnOrName) -> Column:
    """Check whether the address belongs to the home chain."""
    return as_column(address).startswith(chain.NATIVE_PREFIX)


def differ(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two addresses or domains differ. If either is null, a filter drops the row."""
    return as_column(left) != as_column(right)


def mentioned_account(attribute_value: ColumnOrName) -> Column:
    """Return the unquoted attribute value if it is a home-chain account, otherwise null."""
    address = unquote(attribute_value)
    return when(address.startswith(chain.ACCOUNT_PREFIX), address)


def remote_chain(address: ColumnOrName) -> Column:
    """Infer the chain of a remote address: `evm`, its lowercase prefix, or `unknown`."""
    prefix = regexp_extract(address, r"\A[a-z]+", 0)
    return (
        when(as_column(address).startswith("0x"), "evm")
        .when(prefix != "", prefix)
        .otherwise("unknown")
    )


def enters_home_domain(denom: str) -> Column:
    """Check whether a `cctp_transactions` row transfers `denom` to the home chain."""
    return (col("dst_domain") == chain.HOME_DOMAIN) & (col("token_denom") == denom)


def leaves_home_domain(denom: str) -> Column:
    """Check whether a `cctp_transactions` row transfers `denom` from the home chain."""
    return (col("src_domain") == chain.HOME_DOMAIN) & (col("token_denom") == denom)
