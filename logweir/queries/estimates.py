"""Sketch, sampling and ML queries that have no exact SQL equivalent."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from logweir.analytics import clients, estimates
from logweir.models import anomalies, bots, forecast, segments, templates
from logweir.sources.archive import read_table
from logweir.sources.scratch import new_scratch_path

HELD_OUT_FROM = datetime(2024, 3, 25, tzinfo=timezone.utc)
FORECAST_FROM = datetime(2024, 3, 4, tzinfo=timezone.utc)


def approx_daily_distincts(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily distinct counts of clients, URLs and user agents."""
    return estimates.approx_daily_distincts(
        read_table(spark, archive, "parsed_requests")
    )


def approx_weekly_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Write daily client sketches and estimate weekly distinct clients from the sketches alone."""
    sketch_table = estimates.client_sketch_table(
        spark, new_scratch_path(spark, "client-sketches")
    )
    sketch_table.replace(
        estimates.daily_client_sketches(read_table(spark, archive, "parsed_requests")),
        regroup=False,
    )
    return estimates.approx_weekly_clients(sketch_table.read())


def approx_heavy_urls(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate which URLs are heavy hitters, accounting for at least 0.1% of all requests."""
    return estimates.approx_heavy_urls(read_table(spark, archive, "parsed_requests"))


def approx_size_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily response-size percentiles for assets, API calls and pages."""
    return estimates.approx_size_quantiles(
        read_table(spark, archive, "parsed_requests")
    )


def sample_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Return all requests from a deterministic 10% sample of clients."""
    return clients.sample_clients(read_table(spark, archive, "parsed_requests"))


def bot_classifier(
    spark: SparkSession, archive: str, test_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train a bot classifier on analyst labels and score every client."""
    requests = read_table(spark, archive, "parsed_requests")
    labels = read_table(spark, archive, "bot_labels")
    return bots.train_bot_classifier(
        requests, labels, test_from, new_scratch_path(spark, "bot-model")
    ).scores


def client_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster clients into five behavioural segments."""
    return segments.segment_clients(
        read_table(spark, archive, "parsed_requests")
    ).members


def traffic_forecast(
    spark: SparkSession, archive: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast six days of hourly request counts from the preceding weeks and return them with the actuals."""
    return forecast.traffic_forecast(
        read_table(spark, archive, "parsed_requests"), start
    ).hours


def client_anomaly_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a daily anomaly score for each client and identify the feature driving it."""
    return anomalies.client_anomaly_scores(
        read_table(spark, archive, "parsed_requests")
    )


def url_template_mining(spark: SparkSession, archive: str) -> DataFrame:
    """Mine URL templates from the log and aggregate traffic by template."""
    return templates.mine_url_templates(read_table(spark, archive, "parsed_requests"))
