"""Classification of addresses by account kind, trained on analyst labels."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, count_if, get, isnull, lit, when

from pegledger.learning.features import (
    build_behaviour_features,
    feature_vector,
    repartition_deterministically,
)
from pegledger.sources import Sources
from pegledger.storage.scratch import materialize_with


def classify_addresses(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a random forest on the `train` split and predict the kind of every address.

    Labelled addresses that end in a digit are held out as `test` and never used for training.
    """
    feature_cols = [name for name in features.columns if name != "address"]
    split = (
        when(isnull("known_kind"), "unlabelled")
        .when(col("address").rlike(r"[0-9]\z"), "test")
        .otherwise("train")
    )
    is_train = col("split") == "train"
    labelled = features.join(
        labels.selectExpr("address", "kind AS known_kind"), "address", "left"
    )
    df, train_stats = materialize_with(
        labelled.withColumn("split", split), rows=count_if(is_train)
    )
    df = df.select(
        "address",
        "known_kind",
        "split",
        feature_vector(*feature_cols).alias("features"),
    )

    kind = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if train_stats["rows"]:
        train_df = repartition_deterministically(
            df.filter(is_train), train_stats["rows"], "address"
        )
        label_indexer = StringIndexer(
            inputCol="known_kind", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_df)
        forest = RandomForestClassifier(
            numTrees=60, maxDepth=8, minInstancesPerNode=2, seed=1
        )
        # copy() drops the training summary, which references the session and is not serializable.
        df = forest.fit(label_indexer.transform(train_df)).copy().transform(df)
        kind = get(lit(label_indexer.labelsArray[0]), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    prediction_cols = kind.alias("predicted_kind"), confidence.alias("confidence")
    return df.select("address", "known_kind", "split", *prediction_cols)


def address_kind_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each profiled address's predicted kind, its probability and any known label."""
    sources = Sources(spark, source_dir)
    return classify_addresses(
        build_behaviour_features(sources), sources.read("address_labels")
    )
