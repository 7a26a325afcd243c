"""Behavioural features for addresses, and helpers for reproducible model training."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
)

from pegledger.analytics.addresses import ROLES, get_address_actions, build_profiles
from pegledger.functions import ColumnOrName, as_column
from pegledger.functions.amounts import sum_columns, or_zero, sum_if
from pegledger.functions.dates import trunc_to_hour
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize

_TRAINING_ROWS_PER_TASK = 20_000
_MAX_TRAINING_TASKS = 4096


def build_behaviour_features(sources: Sources) -> DataFrame:
    """Build non-null numeric features per profiled `address`, none based on the address string.

    Counts and amounts are log-scaled. `same_hour_turnaround` is the share of actions in hours with
    both inflows and outflows. `same_amount_relay` is the share of actions whose amount was both
    received and sent.
    """
    actions = materialize(
        get_address_actions(sources, details=True).select(
            "address", "role", "block_timestamp", "counterparty", "amount"
        )
    )
    total_actions = sum_columns(ROLES)
    count_features = build_profiles(actions).select(
        "address",
        *(log1p(role).alias(role) for role in ROLES),
        *((col(role) / total_actions).alias(f"{role}_share") for role in ROLES),
        log1p("active_days").alias("active_days"),
        log1p(datediff("last_date", "first_date")).alias("lifetime"),
        log(total_actions / col("active_days")).alias("actions_per_day"),
    )
    # Decimal sums are independent of row order, which keeps training reproducible.
    log_amount = log1p("amount").cast("decimal(7,4)")
    variance = greatest(
        avg(log_amount * log_amount) - avg(log_amount) * avg(log_amount), lit(0)
    )
    amount_features = actions.groupBy("address").agg(
        log1p(count_distinct("counterparty")).alias("counterparties"),
        or_zero(avg(log_amount)).cast("double").alias("typical_amount"),
        or_zero(F.min(log_amount)).cast("double").alias("smallest_amount"),
        sqrt(variance).alias("amount_spread"),
    )
    return (
        count_features.join(amount_features, "address")
        .join(
            _compute_bidirectional_share(
                actions, trunc_to_hour(), "same_hour_turnaround"
            ),
            "address",
        )
        .join(
            _compute_bidirectional_share(actions, col("amount"), "same_amount_relay"),
            "address",
        )
    )


def _compute_bidirectional_share(
    actions: DataFrame, group_key: Column, output_col: str
) -> DataFrame:
    role = col("role")
    is_bidirectional = bool_or(role.endswith("_in")) & bool_or(role.endswith("_out"))
    bidirectional_count = sum_if(expr("two_way AND trait IS NOT NULL"), "actions")
    return (
        actions.groupBy("address", group_key.alias("trait"))
        .agg(is_bidirectional.alias("two_way"), count("*").alias("actions"))
        .groupBy("address")
        .agg((bidirectional_count / F.sum("actions")).alias(output_col))
    )


def feature_vector(*features: ColumnOrName) -> Column:
    """Assemble the columns into an MLlib vector column named `features`."""
    return array_to_vector(array(*_cast_to_doubles(features))).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, *features: ColumnOrName
) -> Column:
    """Express a fitted linear model as a column, to avoid serializing the model to executors."""
    terms = zip(
        model.coefficients.toArray().tolist(), _cast_to_doubles(features), strict=True
    )
    return sum_columns(weight * feature for weight, feature in terms) + model.intercept


def _cast_to_doubles(features: Iterable[ColumnOrName]) -> list[Column]:
    return [as_column(feature).cast("double") for feature in features]


def repartition_deterministically(
    df: DataFrame, row_count: int, *key_cols: str
) -> DataFrame:
    """Repartition by a unique key and sort within partitions.

    MLlib seeds its sampling per partition. Deterministic partitioning makes a model depend only on
    the data, not on the input file layout or the cluster size.
    """
    num_partitions = min(row_count // _TRAINING_ROWS_PER_TASK + 1, _MAX_TRAINING_TASKS)
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
