"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.customers import buyer_measures

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_buyers(
    transactions: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each buyer's RFM metrics and ``segment``, numbered from 0 by ascending typical spend.

    The metrics are heavily skewed, so they are log-transformed and standardised before clustering.
    """
    buyers = buyer_measures(transactions).withColumn(
        "monetary", F.col("monetary").cast("double")
    )
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    stat_exprs = [F.array(*map(agg_fn, log_cols)) for agg_fn in (F.avg, F.stddev_pop)]
    means, stddevs = buyers.agg(*stat_exprs).first()
    if not any(stddevs):
        return buyers.withColumn("segment", F.lit(0))

    standardised = [
        (col - mean) / (std or 1) for col, mean, std in zip(log_cols, means, stddevs)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.005).fit(features_df)

    spending = [
        centre[RFM_COLUMNS.index("monetary")] for centre in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(spending)), key=spending.__getitem__)
    segment = (F.array_position(F.lit(cluster_order), F.col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )
