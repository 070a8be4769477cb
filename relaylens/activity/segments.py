"""Behavioural segmentation of accounts using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count_if, lit, log1p

from relaylens.kinds import ACTION_COLUMNS
from relaylens.operators.training import repartition_for_training
from relaylens.storage.scratch import materialize


def _with_feature_vector(counts: DataFrame) -> DataFrame:
    features = array_to_vector(array(*map(log1p, ACTION_COLUMNS.values())))
    return counts.withColumn("position", features)


def segment_accounts(
    actions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each account with its counts for the six action types and its zero-based ``segment``.

    Features are scaled as ln(1 + count) so that a bot does not form its own cluster. Accounts with
    identical counts are collapsed into one weighted training point. Segments are numbered by
    ascending centroid activity, which keeps the labels comparable across runs.
    """
    feature_columns = list(ACTION_COLUMNS.values())
    count_exprs = (
        count_if(col("kind") == kind).alias(name)
        for kind, name in ACTION_COLUMNS.items()
    )
    accounts = materialize(actions.groupBy("pubkey").agg(*count_exprs))
    weighted_points = materialize(accounts.groupBy(*feature_columns).count())
    num_points = weighted_points.count()
    if num_points <= 1:
        return accounts.withColumn("segment", lit(0))
    # MLlib fails if it starts with fewer than k centroids. Sampling from distinct points prevents that.
    model = KMeans(
        k=min(num_segments, num_points),
        initMode="random",
        seed=seed,
        featuresCol="position",
        weightCol="count",
        predictionCol="centre",
    ).fit(
        _with_feature_vector(
            repartition_for_training(weighted_points, feature_columns, num_points)
        )
    )
    centroid_activity = [centroid.sum() for centroid in model.clusterCenters()]
    sorted_cluster_ids = sorted(
        range(len(centroid_activity)), key=centroid_activity.__getitem__
    )
    segment = array_position(lit(sorted_cluster_ids), col("centre")) - 1
    return model.transform(_with_feature_vector(accounts)).select(
        "pubkey", *feature_columns, segment.cast("int").alias("segment")
    )
