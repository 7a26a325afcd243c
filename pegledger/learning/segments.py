"""Behavioural segmentation of addresses using k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, log1p, row_number, sqrt

from pegledger.analytics.addresses import ROLES, address_profiles
from pegledger.functions.amounts import sum_columns
from pegledger.learning.features import feature_vector, repartition_deterministically
from pegledger.session import run_in_parallel
from pegledger.storage.scratch import materialize, materialize_with


def segment(
    profiles: DataFrame, num_segments: int = 6, num_restarts: int = 4
) -> DataFrame:
    """Cluster addresses with k-means on ln(1 + count) of each role. Segment 0 is the largest.

    Most addresses have the same counts as many others, so the model is fitted on deduplicated
    points, weighted by address count. The restart with the lowest training cost is used.
    """
    profiles = materialize(profiles.select("address", *ROLES))
    points, stats = materialize_with(
        profiles.groupBy(*ROLES).count(), points=count("*")
    )
    points = points.withColumn("features", feature_vector(*map(log1p, ROLES)))
    if stats["points"] > num_segments:
        model = _fit_best_kmeans(
            repartition_deterministically(points, stats["points"], *ROLES),
            num_segments,
            num_restarts,
        )
        points = model.transform(points)
    else:
        points = points.withColumn(
            "prediction", row_number().over(Window.orderBy(*ROLES))
        )

    weight = col("count")
    centroids = (
        points.groupBy("prediction")
        .agg(
            F.sum(weight).alias("addresses"),
            *(
                (F.sum(log1p(r) * weight) / F.sum(weight)).alias(f"mean_{r}")
                for r in ROLES
            ),
        )
        .withColumn(
            "segment",
            row_number().over(Window.orderBy(desc("addresses"), "prediction")) - 1,
        )
    )
    distance = sqrt(
        sum_columns((log1p(role) - col(f"mean_{role}")) ** 2 for role in ROLES)
    )
    assignments = points.join(broadcast(centroids), "prediction").withColumn(
        "distance", distance
    )
    return profiles.join(assignments, list(ROLES)).select(
        "address", sum_columns(ROLES).alias("actions"), "segment", "distance"
    )


def _fit_best_kmeans(points: DataFrame, k: int, num_restarts: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # Unlike the default mode, random init on distinct points always yields `k` centroids.
        k_means = KMeans(
            k=k, weightCol="count", initMode="random", seed=seed, maxIter=50
        )
        return k_means.fit(points)

    points.persist()
    try:
        models = run_in_parallel(points.sparkSession, fit, range(num_restarts))
    finally:
        points.unpersist()
    # Round the cost so that distributed summation order cannot break ties between equal fits.
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))


def address_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each profiled address to one of six segments, with its distance to the centroid."""
    return segment(address_profiles(spark, source_dir))
