"""Compare the stored models of two targets row by row to find those that need a refresh."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zip_with,
)

from pegledger.operators.joins import union_all
from pegledger.plans.models import Model
from pegledger.plans.warehouse import Warehouse
from pegledger.storage.scratch import materialize
from pegledger.storage.table import Table

DRIFT_STATUSES = ("only_production", "only_development", "changed", "unchanged")

_DATE_COLUMNS = ("date", "block_date")


def audit_drift(
    production: Warehouse,
    development: Warehouse,
    models: Sequence[Model],
    findings_table: Table,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each model's row counts per status in `DRIFT_STATUSES` and its `first_drift_date`.

    Rows are joined on the model's key. Comparisons are null-safe, and doubles may differ by
    `tolerance` relative to the larger magnitude. `findings_table` is overwritten with every
    unmatched or changed row, with its key and both sides' values as JSON. Neither target is
    modified. Views store no data and are skipped.
    """
    if (production.root, production.target) == (development.root, development.target):
        raise ValueError("Drift is measured between two different targets")
    stored_models = [model for model in models if model.materialization != "view"]
    production_df, development_df = (
        union_all(
            _normalize_for_comparison(model, warehouse.read(model.name), side)
            for model in stored_models
        )
        for side, warehouse in (
            ("production", production),
            ("development", development),
        )
    )

    def values_differ(left: Column, right: Column) -> Column:
        is_close = F.abs(left - right) <= tolerance * greatest(
            F.abs(left), F.abs(right)
        )
        return ~coalesce(left.eqNullSafe(right) | is_close, lit(False))

    doubles_differ = zip_with(
        "production.doubles", "development.doubles", values_differ
    )
    status = (
        when(isnull("development"), "only_production")
        .when(isnull("production"), "only_development")
        .when(col("production.others") != col("development.others"), "changed")
        .when(array_contains(doubles_differ, True), "changed")
        .otherwise("unchanged")
    )
    comparison = materialize(
        production_df.join(development_df, ["model", "key"], "full").select(
            "model",
            "key",
            status.alias("status"),
            coalesce("production.date", "development.date").alias("date"),
            *(
                col(f"{side}.values").alias(side)
                for side in ("production", "development")
            ),
        )
    )
    has_drift = col("status") != "unchanged"
    findings_table.replace(comparison.filter(has_drift))
    model_names = explode(lit([model.name for model in stored_models])).alias("model")
    return (
        union_all([production.spark.range(1).select(model_names), comparison])
        .groupBy("model")
        .agg(
            *(count_if(col("status") == name).alias(name) for name in DRIFT_STATUSES),
            F.min(when(has_drift, col("date"))).alias("first_drift_date"),
        )
    )


def _normalize_for_comparison(model: Model, df: DataFrame, side: str) -> DataFrame:
    """Project a model's rows to a common schema so that a single join can compare all models."""

    def as_json(columns: Sequence[str]) -> Column:
        options = {
            "ignoreNullFields": "false",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }
        return to_json(struct(*columns), options)

    value_columns = [name for name in df.columns if name not in model.key]
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    date = next((col(name) for name in _DATE_COLUMNS if name in df.columns), lit(None))
    payload = struct(
        date.cast("date").alias("date"),
        array(*double_columns).cast("array<double>").alias("doubles"),
        as_json([name for name in value_columns if name not in double_columns]).alias(
            "others"
        ),
        as_json(value_columns).alias("values"),
    )
    key = as_json(model.key).alias("key")
    return df.select(lit(model.name).alias("model"), key, payload.alias(side))
