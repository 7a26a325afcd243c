"""USDN prices in USDC, derived from swaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct

from pegledger.analytics.transfers import TRANSFER_KEY, get_settled_transfers
from pegledger.chain import USDC_DENOM, USDN_DENOM
from pegledger.functions.amounts import safe_divide, to_tokens
from pegledger.functions.dates import trunc_to_hour
from pegledger.functions.denoms import swap_leg_amount, is_swap_pair
from pegledger.operators.ordered import asof_join
from pegledger.operators.outcomes import settled
from pegledger.sources import Sources
from pegledger.sources.schemas import MESSAGE_ORDER


def get_usdn_trades(sources: Sources) -> DataFrame:
    """Return USDC/USDN swaps with positive `usdc` and `usdn` amounts, settled or not."""
    return (
        sources.read("swaps")
        .filter(
            is_swap_pair(USDC_DENOM, USDN_DENOM) | is_swap_pair(USDN_DENOM, USDC_DENOM)
        )
        .filter("token_amount_in > 0 AND token_amount_out > 0")
        .withColumns(
            {"usdc": swap_leg_amount(USDC_DENOM), "usdn": swap_leg_amount(USDN_DENOM)}
        )
        .select(*MESSAGE_ORDER, "usdc", "usdn")
    )


def get_priced_trades(sources: Sources) -> DataFrame:
    """Return deduplicated, settled trades with a `price` column."""
    trades = settled(get_usdn_trades(sources), sources.transactions())
    return trades.withColumn("price", safe_divide("usdc", "usdn"))


def swap_price_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute OHLC prices and the volume-weighted average price for each hour with a trade."""
    trade_order = struct(*MESSAGE_ORDER)
    return (
        get_priced_trades(Sources(spark, source_dir))
        .groupBy(trunc_to_hour().alias("hour_start"))
        .agg(
            count("*").alias("trades"),
            min_by("price", trade_order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", trade_order).alias("close_price"),
            F.sum("usdn").alias("usdn_volume"),
            safe_divide(F.sum("usdc"), F.sum("usdn")).alias("vwap"),
        )
    )


def usdn_transfers_at_market_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value each USDN transfer in USDC using the latest trade at or before it, however stale."""
    sources = Sources(spark, source_dir)
    transfer_columns = [*TRANSFER_KEY, "block_timestamp", "amount"]
    transfers = get_settled_transfers(sources, [USDN_DENOM]).select(*transfer_columns)
    trades = get_priced_trades(sources).select(*MESSAGE_ORDER, "price")
    return asof_join(transfers, trades, [], "block_timestamp", "trade").select(
        *transfer_columns,
        col("trade.block_timestamp").alias("priced_at"),
        "trade.price",
        to_tokens(expr("amount * trade.price")).alias("usdc_value"),
    )
