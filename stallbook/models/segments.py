"""Segment active listings by price and buyer interest for targeting bulk actions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from stallbook.functions.status import has_status
from stallbook.models.features import safe_log1p

FEATURE_COLUMNS = ("list_price", "views", "watchers", "bids")

# A few heavily duplicated points can leave a cluster empty; if so, retry with more initialization steps.
_INIT_STEPS = (2, 8)


def segment_listings(
    listings: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each active listing's k-means `segment` and its `distance` from that segment's centroid.

    Features are log-transformed and standardized to mean 0 and variance 1. Constant features are set to 0.
    """
    log_features = listings.filter(has_status("listed")).select(
        "id", *[safe_log1p(name).alias(name) for name in FEATURE_COLUMNS]
    )
    stat_exprs = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURE_COLUMNS
    ]
    scaled_cols = {
        name: (col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            FEATURE_COLUMNS, log_features.agg(*stat_exprs).first()
        )
        if has_variance
    }
    if not scaled_cols:
        return log_features.select(
            "id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    return _assign_clusters(
        log_features.withColumns(
            dict.fromkeys(FEATURE_COLUMNS, lit(0.0)) | scaled_cols
        ),
        num_segments,
        seed,
    )


def _assign_clusters(scaled_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    features_df = scaled_df.withColumn(
        "features", array_to_vector(array(*FEATURE_COLUMNS))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    )
    for init_steps in _INIT_STEPS:
        clustered_df = (
            kmeans.setInitSteps(init_steps).fit(features_df).transform(features_df)
        )
        # The model's centroids lag one iteration behind its assignments, so recompute them.
        centroids = dict(
            clustered_df.groupBy("segment")
            .agg(array(*map(avg, FEATURE_COLUMNS)))
            .collect()
        )
        if len(centroids) == num_segments:
            break
    centroid = coalesce(
        *[
            when(col("segment") == segment, lit(mean))
            for segment, mean in centroids.items()
        ]
    )
    distance = sqrt(
        sum(
            (col(name) - centroid[axis]) ** 2
            for axis, name in enumerate(FEATURE_COLUMNS)
        )
    )
    return clustered_df.select("id", "segment", distance.alias("distance"))
