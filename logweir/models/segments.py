"""Behavioural client segmentation using k-means."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.responses import is_client_error
from logweir.functions.urls import url_kind, url_path
from logweir.models.features import share_where
from logweir.sources.scratch import stored, temporary_folder

log = logging.getLogger(__name__)

FEATURES = (
    "log_requests",
    "log_paths",
    "log_days",
    "client_error_share",
    "asset_share",
)


class Segments(NamedTuple):
    members: DataFrame
    profiles: DataFrame


def segment_clients(
    requests: DataFrame, num_segments: int = 5, seed: int = 1
) -> Segments:
    """Cluster clients with k-means on their standardised `FEATURES`.

    `members` holds each client's `segment`; `profiles` holds each segment's size and feature means.
    """
    client_features = requests.groupBy("ip").agg(
        F.count("*").alias("requests"),
        F.log(F.count("*")).alias("log_requests"),
        F.log(F.count_distinct(url_path("url"))).alias("log_paths"),
        F.log(F.count_distinct("log_date")).alias("log_days"),
        share_where(is_client_error()).alias("client_error_share"),
        share_where(url_kind(F.col("url")) == "asset").alias("asset_share"),
    )
    with temporary_folder(requests.sparkSession) as temp_dir:
        clients = stored(
            _cluster_clients(
                stored(client_features, f"{temp_dir}/clients"), num_segments, seed
            )
        )
    means = [F.avg(name).alias(name) for name in FEATURES]
    profiles = clients.groupBy("segment").agg(F.count("*").alias("clients"), *means)
    for profile in sorted(profiles.collect()):
        log.info("client segments: %s", profile.asDict())
    return Segments(clients.select("ip", "requests", "segment"), profiles)


def _cluster_clients(clients: DataFrame, num_segments: int, seed: int) -> DataFrame:
    feature_stats = clients.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    # Spark's k-means fails unless there are at least two distinct points.
    if not any(stddev for _, stddev in feature_stats):
        return clients.withColumn("segment", F.lit(0))
    scaled = [
        (F.col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    features_df = clients.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
