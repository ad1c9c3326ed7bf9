"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

_RFM_COLUMNS = ("recency_days", "order_count", "revenue")


def segment_customers(
    customers: DataFrame, segment_count: int = 5, seed: int = 1
) -> DataFrame:
    """Add a `segment_no` using k-means on log-transformed, standardized RFM features.

    Segments are numbered by descending centroid revenue, so segment 1 has the highest spenders.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    count, means, stddevs = customers.agg(
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not count:
        return customers.withColumn("segment_no", lit(1))

    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    with_features = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segment_count, seed=seed, maxIter=50, tol=0.01).fit(with_features)
    centroid_revenues = [
        centroid[_RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(centroid_revenues)), key=centroid_revenues.__getitem__, reverse=True
    )
    segment_no = array_position(lit(ranked_clusters), col("prediction")).cast("int")
    return model.transform(with_features).select(
        *customers.columns, segment_no.alias("segment_no")
    )
