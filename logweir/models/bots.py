"""Behavioural bot classification, trained on analyst labels."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clients import is_declared_bot
from logweir.functions.numbers import total
from logweir.functions.responses import is_client_error
from logweir.functions.urls import url_kind, url_path
from logweir.models.features import (
    approx_distinct_count,
    share_where,
    timestamp_hour_prefix,
    timestamp_minute_prefix,
)
from logweir.sources.scratch import stored, stored_with, temporary_folder

log = logging.getLogger(__name__)

_SCORE_DECIMALS = 5
_EXAMPLES_PER_TASK = 20_000

# Tells Spark ML that there are two classes, even if the training set contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class EvaluationMetrics(NamedTuple):
    """Class counts and ROC AUC on the test set. The AUC is None unless both classes are present."""

    bots: int
    people: int
    area_under_roc: float | None


class BotScores(NamedTuple):
    scores: DataFrame
    quality: EvaluationMetrics


def build_client_features(requests: DataFrame) -> DataFrame:
    """Aggregate requests into one row of numeric features per `ip`."""
    return requests.groupBy("ip").agg(
        *[expr.alias(name) for name, expr in _build_feature_aggregates().items()]
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label and its `labeled_at` for each `ip`. Ties resolve to "bot"."""
    latest = F.max(F.struct("labeled_at", "is_bot")).alias("latest")
    return (
        labels.dropna(subset="is_bot")
        .groupBy("ip")
        .agg(latest)
        .select("ip", "latest.*")
    )


def train_bot_classifier(
    requests: DataFrame, labels: DataFrame, test_start: datetime, model_path: str
) -> BotScores:
    """Train on clients last labeled before `test_start`, save the model, and score every client.

    Later labels are used only for evaluation. `split` marks each client as train, test or unlabeled.
    """
    split = F.when(F.col("labeled_at") < test_start, "train").when(
        F.col("labeled_at") >= test_start, "test"
    )
    clients = build_client_features(requests).join(
        get_latest_labels(labels), "ip", "left"
    )
    with temporary_folder(requests.sparkSession) as temp_dir:
        clients, counts = stored_with(
            clients.withColumn("split", split.otherwise("unlabeled")),
            f"{temp_dir}/clients",
            examples=F.count_if(F.col("split") == "train"),
        )
        _fit_pipeline(
            clients.filter(F.col("split") == "train"), counts["examples"]
        ).save(model_path)
        # Reload the model: a newly fitted one references the Spark session and cannot be serialized to executors.
        scores = stored(
            _with_bot_score(PipelineModel.load(model_path), clients).select(
                "ip", "split", "bot_score", "is_bot"
            )
        )
    log.info(
        "bot classifier: learned from %d clients, saved to %s",
        counts["examples"],
        model_path,
    )
    metrics = _evaluate_auc(scores.filter(F.col("split") == "test"))
    log.info(
        "bot classifier: %d bots and %d people held out, area under the ROC curve %s",
        *metrics,
    )
    return BotScores(scores.drop("is_bot"), metrics)


def score_clients(requests: DataFrame, model_path: str) -> DataFrame:
    """Compute each client's `bot_score`, from 0 to 1, using a saved model."""
    return _with_bot_score(
        PipelineModel.load(model_path), build_client_features(requests)
    ).select("ip", "bot_score")


def _build_feature_aggregates() -> dict[str, Column]:
    url = F.col("url")
    method = F.col("method")
    status = F.col("status_code")
    request_count = F.count("*")
    return {
        "requests": request_count,
        "days_spanned": F.datediff(F.max("log_date"), F.min("log_date")),
        "paths_per_request": approx_distinct_count(url_path(url)) / request_count,
        "minutes_per_request": approx_distinct_count(timestamp_minute_prefix())
        / request_count,
        "hours_per_request": approx_distinct_count(timestamp_hour_prefix())
        / request_count,
        "agents": approx_distinct_count("user_agent"),
        "declared_bot": share_where(is_declared_bot("user_agent")),
        "browser_agent": share_where(F.col("user_agent").startswith("Mozilla/")),
        "assets": share_where(url_kind(url) == "asset"),
        "api_calls": share_where(url_kind(url) == "api"),
        "with_query": share_where(url.contains("?")),
        "crawler_files": share_where(url.isin("/robots.txt", "/sitemap.xml")),
        "icons": share_where(url == "/favicon.ico"),
        "products": share_where(url.startswith("/product/")),
        "shopping": share_where(url.startswith("/cart") | url.startswith("/checkout")),
        "posts": share_where(method == "POST"),
        "other_methods": share_where(~method.isin("GET", "POST")),
        "cached": share_where(status == "304"),
        "client_errors": share_where(is_client_error()),
    }


def _fit_pipeline(train_df: DataFrame, row_count: int) -> PipelineModel:
    """Fit a random forest pipeline. If the training set is empty, the pipeline only assembles the features."""
    stages = [
        VectorAssembler(
            inputCols=list(_build_feature_aggregates()), outputCol="features"
        )
    ]
    if row_count:
        stages.append(
            RandomForestClassifier(
                numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=1
            )
        )
    # Random forest sampling depends on partitioning and row order, so make both deterministic.
    partitioned_df = train_df.repartition(
        row_count // _EXAMPLES_PER_TASK + 1, "ip"
    ).sortWithinPartitions("ip")
    label = (
        F.col("is_bot").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    return Pipeline(stages=stages).fit(partitioned_df.select("*", label))


def _with_bot_score(model: PipelineModel, clients: DataFrame) -> DataFrame:
    predictions = model.transform(clients)
    bot_probability = (
        vector_to_array("probability")[1]
        if "probability" in predictions.columns
        else F.lit(0.5)
    )
    return predictions.withColumn(
        "bot_score", F.round(bot_probability, _SCORE_DECIMALS)
    )


def _evaluate_auc(test_df: DataFrame) -> EvaluationMetrics:
    """Compute ROC AUC as the probability that a bot scores higher than a human, counting ties as half.

    Scores are rounded, so the unpartitioned window sorts at most 100,001 rows.
    """
    counts_by_score = test_df.groupBy("bot_score").agg(
        F.count_if("is_bot").alias("bots"), F.count_if(~F.col("is_bot")).alias("people")
    )
    humans_below = (
        F.sum("people").over(Window.orderBy("bot_score")) - F.col("people") / 2
    )
    pair_counts = counts_by_score.withColumn("wins", F.col("bots") * humans_below)
    bots, humans, u_statistic = pair_counts.agg(
        total("bots"), total("people"), F.sum("wins")
    ).first()
    return EvaluationMetrics(
        bots, humans, u_statistic / (bots * humans) if bots and humans else None
    )
