"""Registry of the analyses and streaming jobs available from the CLI, keyed by name."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pegledger.analytics import (
    addresses,
    balances,
    dashboards,
    engagement,
    estimates,
    events,
    markets,
    patterns,
    transfers,
    vault,
)
from pegledger.graph import groups, lineage, rank, rings, taint, tracing
from pegledger.learning import anomalies, churn, forecast, kinds, segments
from pegledger.plans.warehouse import Warehouse
from pegledger.quality import audits, message_shapes, quarantine, raw_tables
from pegledger.streaming import ingest, monitors, reports
from pegledger.streaming.runtime import Streams
from pegledger.tokens import USDC, USDN

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job
    for job in (
        raw_tables.source_not_null_check,
        raw_tables.tx_id_unique_check,
        raw_tables.event_key_unique_check,
        raw_tables.missing_block_ranges,
        raw_tables.late_arrival_profile,
        message_shapes.message_schema_profile,
        quarantine.event_amount_quarantine,
        quarantine.message_quarantine,
        audits.transaction_link_audit,
        audits.cctp_source_reconciliation,
        audits.usdc_supply_audit,
        audits.supply_balance_reconciliation,
        audits.spine_gap_audit,
        audits.message_failure_rates,
        transfers.send_coins,
        transfers.token_transfers,
        transfers.all_token_daily_report,
        transfers.volume_period_rollup,
        transfers.cross_chain_net_flows,
        dashboards.token_daily_overview,
        dashboards.usdn_yield_rate,
        dashboards.usdc_cctp_volume_by_source,
        balances.daily_address_balances,
        balances.daily_holder_counts,
        balances.top_holders_monthly,
        balances.dormant_supply_monthly,
        balances.holder_concentration,
        balances.usdn_yield_attribution,
        vault.vault_locked_daily,
        vault.vault_lot_matching,
        markets.swap_price_candles,
        markets.usdn_transfers_at_market_rate,
        patterns.pass_through_transfers,
        patterns.round_trip_sends,
        patterns.organic_send_volume,
        patterns.unusual_transfers,
        engagement.user_activity,
        engagement.address_first_seen,
        engagement.rolling_active_users,
        engagement.cohort_retention,
        engagement.weekly_growth_accounting,
        engagement.token_user_overlap,
        addresses.address_profiles,
        addresses.address_sessions,
        addresses.usdn_adoption_funnel,
        events.decoded_events,
        events.address_tx_history,
        estimates.approx_active_users,
        estimates.approx_transfer_size_quantiles,
        estimates.approx_busiest_addresses,
        groups.address_clusters,
        groups.address_communities,
        lineage.funding_lineage,
        rank.address_rank,
        rings.circular_send_rings,
        tracing.fund_tracing,
        taint.tainted_balance_shares,
        segments.address_segments,
        kinds.address_kind_classifier,
        churn.user_churn_model,
        forecast.transfer_count_forecast,
        anomalies.address_anomaly_scores,
    )
}

STREAMS: dict[str, Callable[[Streams, Warehouse], DataStreamWriter]] = {
    "event_log": ingest.event_log_stream,
    "usdc_supply": partial(reports.supply_stream, token=USDC),
    "usdn_supply": partial(reports.supply_stream, token=USDN),
    "usdc_users": partial(reports.users_stream, token=USDC),
    "usdn_users": partial(reports.users_stream, token=USDN),
    "block_counts": reports.block_counts_stream,
    "bridge_volume": monitors.bridge_volume_stream,
    "vault_positions": monitors.vault_positions_stream,
    "peg_windows": monitors.peg_windows_stream,
}
