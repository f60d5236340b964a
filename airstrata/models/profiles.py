"""Cluster stations by their pollutant mix."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.columns import AVERAGES, POLLUTANTS, STATION_COLUMNS
from airstrata.concurrency import run_together
from airstrata.functions.base import sum_of
from airstrata.sources.scratch import eager_checkpoint

SHARE_COLUMNS = tuple(f"{pollutant.prefix}_share" for pollutant in POLLUTANTS)

_SEEDS = range(5)


def compute_pollutant_shares(hours: DataFrame) -> DataFrame:
    """Compute each pollutant's share of the sum of a station's mean positive levels."""

    def positive_mean(name: str) -> Column:
        return F.coalesce(
            F.avg(F.when(F.col(name) > 0, F.col(name))), F.lit(0.0)
        ).alias(name)

    means_df = hours.groupBy(*STATION_COLUMNS).agg(*map(positive_mean, AVERAGES))
    total = sum_of(AVERAGES)
    return means_df.filter(total > 0).select(
        *STATION_COLUMNS,
        *(
            (F.col(mean) / total).alias(share)
            for mean, share in zip(AVERAGES, SHARE_COLUMNS)
        ),
    )


def cluster_stations(hours: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each station's pollutant shares and zero-based k-means ``cluster``."""
    shares_df = eager_checkpoint(compute_pollutant_shares(hours))
    num_clusters = min(
        num_clusters, shares_df.select(*SHARE_COLUMNS).distinct().count()
    )
    if num_clusters < 2:
        return shares_df.withColumn("cluster", F.lit(0).cast("long"))
    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(shares_df)
    clustered_df = _fit_best_kmeans(features_df, num_clusters).transform(features_df)
    return clustered_df.select(
        *shares_df.columns, F.col("prediction").cast("long").alias("cluster")
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and keep the lowest-cost model, to avoid poor local optima."""
    fit_jobs = (
        partial(KMeans(k=num_clusters, seed=seed).fit, features_df) for seed in _SEEDS
    )
    models = run_together(features_df.sparkSession, *fit_jobs)
    return min(models, key=lambda model: model.summary.trainingCost)
