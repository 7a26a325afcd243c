"""Unsupervised anomaly scoring of addresses for bot detection."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    desc,
    inline,
    lit,
    log,
    log1p,
    max_by,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from pegledger.analytics.addresses import get_address_actions
from pegledger.functions.amounts import sum_if
from pegledger.functions.dates import to_utc_date
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize, materialize_with

# Maps each feature to the direction that indicates automation. Activity, speed and wealth are
# excluded: traders and exchanges are outliers on those too, but do not inflate user counts.
BOT_FEATURES = dict.fromkeys(("relays", "passed_on", "mutual_sends", "dust_sends"), 1)

# Pseudocount added to each address's action total, so that one chance match carries little weight.
_SMOOTHING_COUNT = 4
_AMOUNT_BAND = 0.05


def compute_bot_feature_shares(actions: DataFrame) -> DataFrame:
    """Compute the smoothed share of actions matching each of the `BOT_FEATURES`, per `address`.

    relays: nearly the same amount is bridged in and out on the same day.
    passed_on: exactly the same amount is both received and sent.
    mutual_sends: two parties send to each other on the same day.
    dust_sends: the amount sent is below the first quartile of all actions.
    """
    actions = materialize(
        actions.select("address", "role", "block_timestamp", "counterparty", "amount")
    )
    role = col("role")
    band = F.round(log1p("amount") / _AMOUNT_BAND)
    is_send = role.startswith("sends") & (col("counterparty") != col("address"))
    is_dust = (role == "sends_out") & (band < _first_quartile_band(actions, band))
    is_bidirectional = col("two_way")
    always_true = lit(True)
    # Feature name -> (action filter, grouping keys, group filter).
    feature_specs = {
        "relays": (
            role.rlike("^(bridge|cctp)"),
            [to_utc_date(), band],
            is_bidirectional,
        ),
        "passed_on": (col("amount") > 0, ["amount"], is_bidirectional),
        "mutual_sends": (is_send, ["counterparty", to_utc_date()], is_bidirectional),
        "dust_sends": (is_dust, [role], always_true),
        "any": (always_true, [role], always_true),
    }
    feature_groups = (
        when(
            row_filter, struct(lit(name).alias("trait"), xxhash64(*keys).alias("group"))
        )
        for name, (row_filter, keys, _) in feature_specs.items()
    )
    total = sum_if(col("trait") == "any", "actions") + _SMOOTHING_COUNT
    shares = (
        (sum_if((col("trait") == name) & group_filter, "actions") / total).alias(name)
        for name, (_, _, group_filter) in feature_specs.items()
        if name in BOT_FEATURES
    )
    return (
        actions.select("address", role, inline(array_compact(array(*feature_groups))))
        .groupBy("address", "trait", "group")
        .agg(
            F.count("*").alias("actions"),
            (bool_or(role.endswith("_in")) & bool_or(role.endswith("_out"))).alias(
                "two_way"
            ),
        )
        .groupBy("address")
        .agg(*shares)
    )


def _first_quartile_band(actions: DataFrame, band: Column) -> Column:
    """Return the amount band containing the first quartile. There are fewer than 2,000 bands."""
    band_counts = actions.groupBy(band.alias("band")).count().dropna()
    cdf = F.sum("count").over(Window.orderBy("band")) / F.sum("count").over(
        Window.partitionBy()
    )
    upper_bands = band_counts.withColumn("share", cdf).filter("share >= 0.25")
    return lit(upper_bands.agg(F.min("band")).first()[0])


def score_anomalies(
    features: DataFrame,
    directions: Mapping[str, int] = BOT_FEATURES,
    contamination: float = 0.02,
) -> DataFrame:
    """Compute each address's anomaly score and top feature, and flag the highest scores.

    Each value is scored as the negative log of its empirical tail probability over all addresses,
    and these scores are summed across features (Li et al., 2022). The score is rank-based, so
    extreme values from exchanges or groups of bots cannot distort its scale.
    """
    feature_structs = (
        struct(
            lit(name).alias("trait"), F.round(col(name) * direction, 2).alias("level")
        )
        for name, direction in directions.items()
    )
    values = materialize(features.select("address", *directions)).select(
        "address", inline(array(*feature_structs))
    )
    window = Window.partitionBy("trait")
    count = F.sum("count")
    tail_score = log(count.over(window) / count.over(window.orderBy(desc("level"))))
    model = materialize(
        values.groupBy("trait", "level").count().withColumn("surprise", tail_score)
    )

    scores, threshold = materialize_with(
        values.join(model, ["trait", "level"])
        .groupBy("address")
        .agg(
            F.round(F.sum("surprise"), 9).alias("anomaly_score"),
            max_by("trait", struct("surprise", "trait")).alias("leading_trait"),
        ),
        score=percentile_approx("anomaly_score", 1 - contamination),
    )
    return scores.withColumn(
        "is_anomaly", col("anomaly_score") > lit(threshold["score"])
    )


def address_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return an anomaly score for every profiled address, flagging the top 2% as likely bots."""
    actions = get_address_actions(Sources(spark, source_dir), details=True)
    return score_anomalies(compute_bot_feature_shares(actions))
