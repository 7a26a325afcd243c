"""Entry points that build a model and its dependencies, run checks, and return the stored rows.

Each takes the location of the raw tables. `warehouse` defaults to a new warehouse under the shared
checkpoint directory, and `run_time` defaults to the current time.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from pegledger.plans.checks import build_check_report, require_checks_passed, run_checks
from pegledger.plans.models import MODELS, get_declared_checks, select_models
from pegledger.plans.runner import compute_control_totals, run_models
from pegledger.plans.warehouse import Warehouse
from pegledger.sources import Sources


def build_model(
    name: str,
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build a model and its upstream models, run their checks, and return the model's rows."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = select_models([name], with_upstream=True)
    run_models(Sources(spark, source_dir), warehouse, models, run_time)
    require_checks_passed(run_checks(warehouse, get_declared_checks(models)))
    return warehouse.read(name)


def usdc_daily_mints(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily USDC mints from legacy and current event types, ignoring invalid amounts."""
    return build_model("usdc_daily_mints", spark, source_dir, **options)


def usdc_daily_burns(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily USDC burns from legacy and current event types, ignoring invalid amounts."""
    return build_model("usdc_daily_burns", spark, source_dir, **options)


def usdn_daily_mints(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily USDN portal mints. A non-numeric amount fails the job."""
    return build_model("usdn_daily_mints", spark, source_dir, **options)


def usdn_daily_burns(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily USDN portal burns. A non-numeric amount fails the job."""
    return build_model("usdn_daily_burns", spark, source_dir, **options)


def usdn_daily_yields(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily USDN accrued yield. A non-numeric amount fails the job."""
    return build_model("usdn_daily_yields", spark, source_dir, **options)


def usdc_circulating_supply_daily(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build the daily USDC ledger of mints, burns, net flow and supply, oldest first."""
    ledger = build_model("usdc_circulating_supply_daily", spark, source_dir, **options)
    return ledger.orderBy("date")


def usdn_circulating_supply(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build the daily USDN ledger of mints, burns, yield, net flow and supply, oldest first."""
    return build_model("usdn_circulating_supply", spark, source_dir, **options).orderBy(
        "date"
    )


def usdc_circulating_supply(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build a single-row USDC snapshot of total minted, total burned and circulating supply."""
    return build_model("usdc_circulating_supply", spark, source_dir, **options)


def usdc_daily_vol(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily USDC volume for CCTP, IBC, swaps and sends, newest first."""
    return build_model("usdc_daily_vol", spark, source_dir, **options).orderBy(
        desc("date")
    )


def usdn_daily_vol(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily USDN swap, mint, burn, vault, send and bridge volume, newest first."""
    return build_model("usdn_daily_vol", spark, source_dir, **options).orderBy(
        desc("date")
    )


def usdc_dau(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily active, new and cumulative USDC users (native addresses only), newest first."""
    return build_model("usdc_dau", spark, source_dir, **options).orderBy(desc("date"))


def usdn_dau(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build daily active, new and cumulative USDN users (native and foreign), newest first."""
    return build_model("usdn_dau", spark, source_dir, **options).orderBy(desc("date"))


def block_tx_counts_view(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish a view of transaction counts per block for the last day, and return its rows."""
    return build_model("block_tx_counts_view", spark, source_dir, **options)


def build_all_models(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build all seventeen models, and return each one's row count and control total."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = select_models()
    run_models(Sources(spark, source_dir), warehouse, models, run_time)
    return compute_control_totals(warehouse, models)


def run_declared_checks(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build the models that declare checks, and report every check. Raises if any fails."""
    warehouse = warehouse or Warehouse.scratch(spark)
    models = select_models(
        (name for name in MODELS if MODELS[name].checks), with_upstream=True
    )
    run_models(Sources(spark, source_dir), warehouse, models, run_time)
    return build_check_report(
        spark, require_checks_passed(run_checks(warehouse, get_declared_checks(models)))
    )
