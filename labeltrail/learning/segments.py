"""Cluster customers into peer groups by payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from labeltrail.learning.examples import BEHAVIOUR_FEATURES
from labeltrail.sources.scratch import stage

NUM_SEGMENTS = 6
MAX_ITERATIONS = 60

# K-means has converged once the centroids move less than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def segment_profiles(
    behaviour_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add each customer's k-means ``segment`` and their ``peer_distance`` from that segment's centroid.

    Features are standardised to z-scores; a constant feature is set to 0.
    """
    behaviour_df = stage(behaviour_df)
    feature_stats = behaviour_df.select(
        [struct(avg(name), stddev_pop(name)) for name in BEHAVIOUR_FEATURES]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return behaviour_df.withColumns({"segment": lit(0), "peer_distance": lit(0.0)})
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(BEHAVIOUR_FEATURES, feature_stats, strict=True)
    ]
    features_df = behaviour_df.withColumn("point", array(*z_scores)).withColumn(
        "features", array_to_vector("point")
    )
    kmeans = KMeans(
        k=num_segments,
        seed=0,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    clustered_df = kmeans.fit(features_df).transform(features_df)
    dims = range(len(BEHAVIOUR_FEATURES))
    centroids = clustered_df.groupBy("segment").agg(
        array(*[avg(col("point")[dim]) for dim in dims]).alias("mean")
    )
    distance = sqrt(sum((col("point")[dim] - col("mean")[dim]) ** 2 for dim in dims))
    # Safe to broadcast: there is one centroid per segment, regardless of the number of customers.
    with_centroids = clustered_df.join(broadcast(centroids), "segment")
    return with_centroids.select(
        *behaviour_df.columns, "segment", distance.alias("peer_distance")
    )
