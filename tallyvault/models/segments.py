"""Cluster users into segments by the distribution of their transactions across categories."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, count_if, lit

from tallyvault.models.logistic import (
    MAX_PASSES,
    assemble_features,
    warn_if_not_converged,
)
from tallyvault.schemas import CATEGORY_COL, REGULAR_CATEGORIES

SHARE_COLUMNS = [f"share_{category}" for category in REGULAR_CATEGORIES]


def build_category_profiles(transactions: DataFrame) -> DataFrame:
    """Return each user's `row_count` across the regular categories and each category's share of that count."""
    row_count = count("*")
    shares = [
        count_if(col(CATEGORY_COL) == category) / row_count
        for category in REGULAR_CATEGORIES
    ]
    return (
        transactions.filter(
            col("user_id").isNotNull() & col(CATEGORY_COL).isin(*REGULAR_CATEGORIES)
        )
        .groupBy("user_id")
        .agg(
            row_count.alias("row_count"),
            *[share.alias(name) for name, share in zip(SHARE_COLUMNS, shares)],
        )
    )


def assign_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Return each user's k-means `segment_id` and squared `distance` from that segment's centroid."""
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment_id", lit(0))
    else:
        features_df = profiles.select("*", assemble_features(SHARE_COLUMNS))
        model = KMeans(
            k=n_segments,
            seed=0,
            maxIter=MAX_PASSES,
            tol=2e-3,
            predictionCol="segment_id",
        ).fit(features_df)
        warn_if_not_converged("k-means", model.summary.numIter)
        assignments = model.transform(features_df)
    # Safe to broadcast: one row per segment.
    centroids = broadcast(
        assignments.groupBy("segment_id").agg(
            *[avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS]
        )
    )
    distance = sum((col(name) - col(f"mean_{name}")) ** 2 for name in SHARE_COLUMNS)
    return assignments.join(centroids, "segment_id").select(
        "user_id", "row_count", "segment_id", distance.alias("distance")
    )
