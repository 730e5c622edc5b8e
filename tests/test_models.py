"""Test the trained models on held-out data and synthetic traffic patterns."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.functions.times import HOUR
from logweir.models.anomalies import client_anomaly_scores
from logweir.models.bots import get_latest_labels, score_clients, train_bot_classifier
from logweir.models.forecast import BASELINE_HOURS, traffic_forecast
from logweir.models.segments import segment_clients
from logweir.models.templates import learn_vocabulary, mine_url_templates, with_template
from logweir.queries.estimates import FORECAST_FROM, HELD_OUT_FROM
from logweir.sources.archive import read_table
from tests.builders import MIDNIGHT, make_df, parsed, make_request
from tests.comparing import assert_same_rows, to_normalized_rows


def test_bot_classifier_separates_held_out_clients_without_label_leakage(
    spark, sample_archive, tmp_path
):
    requests_df, labels_df = (
        read_table(spark, sample_archive, name)
        for name in ("parsed_requests", "bot_labels")
    )
    scores_df, metrics = train_bot_classifier(
        requests_df, labels_df, HELD_OUT_FROM, str(tmp_path / "model")
    )
    held_out_rows = (
        scores_df.filter("split = 'test'")
        .join(get_latest_labels(labels_df), "ip")
        .collect()
    )
    bot_scores, human_scores = (
        [row.bot_score for row in held_out_rows if row.is_bot == label]
        for label in (True, False)
    )
    auc = np.mean(np.sign(np.subtract.outer(bot_scores, human_scores)) + 1) / 2
    assert auc >= 0.8
    assert metrics == (len(bot_scores), len(human_scores), pytest.approx(auc))
    assert_same_rows(
        score_clients(requests_df, str(tmp_path / "model")), scores_df.drop("split")
    )

    flipped_labels_df = labels_df.withColumn(
        "is_bot", F.col("is_bot") != (F.col("labeled_at") >= HELD_OUT_FROM)
    )
    assert_same_rows(
        train_bot_classifier(
            requests_df, flipped_labels_df, HELD_OUT_FROM, str(tmp_path / "again")
        ).scores,
        scores_df,
    )


def test_bot_classifier_scores_every_client_with_single_class_labels(
    spark, odd_archive, tmp_path
):
    requests_df, labels_df = (
        read_table(spark, odd_archive, name)
        for name in ("parsed_requests", "bot_labels")
    )
    scores_df, metrics = train_bot_classifier(
        requests_df,
        labels_df.filter("NOT is_bot"),
        HELD_OUT_FROM,
        str(tmp_path / "model"),
    )
    assert_same_rows(
        scores_df.filter("bot_score BETWEEN 0 AND 1").select("ip"),
        requests_df.select("ip").distinct(),
    )
    assert metrics.area_under_roc is None


def compute_behaviour_features(rows: list) -> list[float]:
    return [
        np.log(len(rows)),
        np.log(len({row.url.partition("?")[0] for row in rows})),
        np.log(len({row.log_date for row in rows})),
        np.mean([row.status_code.startswith("4") for row in rows]),
        np.mean([row.url.startswith(("/static/", "/image/")) for row in rows]),
    ]


def test_segments_explain_most_of_the_variance(spark, sample_archive):
    requests_df = read_table(spark, sample_archive, "parsed_requests")
    rows_by_ip = defaultdict(list)
    for row in requests_df.collect():
        rows_by_ip[row.ip].append(row)
    segments = segment_clients(requests_df)
    members = segments.members.collect()
    assert {row.ip: row.requests for row in members} == {
        ip: len(rows) for ip, rows in rows_by_ip.items()
    }

    features = np.array(
        [compute_behaviour_features(rows_by_ip[row.ip]) for row in members]
    )
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([row.segment for row in members])
    centroids = np.array(
        [scaled_features[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((scaled_features - centroids[assignments]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2
    assert (
        np.mean(
            ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == assignments
        )
        >= 0.9
    )
    for segment, client_count, *mean_features in segments.profiles.collect():
        assert client_count == sum(assignments == segment)
        assert mean_features == pytest.approx(
            features[assignments == segment].mean(axis=0)
        )


def test_clients_with_identical_features_share_one_segment(spark):
    members_df = segment_clients(
        parsed(spark, [make_request(ip) for ip in ("a", "b", "")] * 3)
    ).members
    assert_same_rows(members_df, [("a", 3, 0), ("b", 3, 0), ("", 3, 0)])


def test_forecast_learns_seasonality_without_data_leakage(spark):
    rng = random.Random(1)
    start = MIDNIGHT + timedelta(hours=BASELINE_HOURS)
    outage_hour = 100
    spike_hour = 200
    counts = {
        hour: hour % 24 + rng.randrange(4) for hour in range(BASELINE_HOURS + 144)
    } | {outage_hour: 0, spike_hour: 900}
    rows_by_hour = {
        hour: [make_request(second=hour * HOUR + n) for n in range(count)]
        for hour, count in counts.items()
    }
    forecast = traffic_forecast(
        parsed(spark, [row for hour in rows_by_hour for row in rows_by_hour[hour]]),
        start,
    )
    _, actual, predicted = map(
        np.array, zip(*sorted(to_normalized_rows(forecast.hours)))
    )

    baseline = np.mean([counts[hour] for hour in range(BASELINE_HOURS)])
    assert list(actual) == [counts[BASELINE_HOURS + hour] for hour in range(144)]
    assert forecast.error == pytest.approx(np.abs(actual - predicted).mean())
    assert forecast.baseline_error == pytest.approx(np.abs(actual - baseline).mean())
    assert forecast.error < forecast.baseline_error / 4
    history_only_forecast = traffic_forecast(
        parsed(
            spark, [row for hour in range(BASELINE_HOURS) for row in rows_by_hour[hour]]
        ),
        start,
    )
    assert_same_rows(
        history_only_forecast.hours.drop("actual"), forecast.hours.drop("actual")
    )


def test_forecast_uses_fourth_week_but_ignores_sparse_old_days(spark):
    def get_forecast_values(
        weekly_levels: list[int], num_outlier_days: int = 0
    ) -> set[float]:
        hours = range(-168 * len(weekly_levels), 0)
        rows = [
            make_request(second=hour * HOUR)
            for hour in hours
            for _ in range(weekly_levels[hour // 168])
        ]
        outlier_rows = [
            make_request(second=-(9000 + day) * 24 * HOUR)
            for day in range(num_outlier_days)
        ]
        return {
            row.forecast
            for row in traffic_forecast(
                parsed(spark, rows + outlier_rows), MIDNIGHT
            ).hours.collect()
        }

    assert get_forecast_values([2, 4, 6], num_outlier_days=60) == {4}
    assert get_forecast_values([8, 2, 4, 6]) == {5}


def test_forecast_covers_every_hour_with_edge_case_timestamps(spark, odd_archive):
    hourly_df = traffic_forecast(
        read_table(spark, odd_archive, "parsed_requests"), FORECAST_FROM
    ).hours
    assert (
        hourly_df.filter(
            "forecast >= 0 AND NOT isnan(forecast) AND actual >= 0"
        ).count()
        == 144
    )


def test_malicious_clients_get_highest_anomaly_scores(spark):
    """The brute-force login attempts and URL probes are synthetic."""
    normal_rows = [
        make_request(f"person {n}", 70 * i, f"/page/{i}")
        for n in range(300)
        for i in range(n % 30 + 1)
    ]
    brute_force_rows = [
        make_request("guesser", i, "/login", "401", "POST") for i in range(25)
    ]
    probe_rows = [
        make_request("prober", 70 * i, f"/gone/{i}", "404", size="-", agent="")
        for i in range(25)
    ]
    scores = (
        client_anomaly_scores(
            parsed(spark, normal_rows + brute_force_rows + probe_rows)
        )
        .orderBy(F.desc("anomaly_score"))
        .collect()
    )
    assert len(scores) == 302
    assert [row.ip for row in scores[:2]] == ["guesser", "prober"]
    assert (scores[1].top_measure, scores[1].top_value) == ("not_found", 25)


def test_templates_are_learned_and_generalise_to_unseen_urls(spark):
    def make_templates_by_url(number: int) -> dict[str, str]:
        return {
            f"/product/{number}/name-{number}?a=/b": "/product/{number}/{text}",
            f"/api/v1/price/{number}": "/api/v1/price/{number}",
            f"/api/v1/stock/{number}": "/api/v1/stock/{number}",
            f"/blog/é{number}/": "/blog/{text}/",
            "/cart": "/cart",
        }

    repeated_ids = [7] * 200
    requests_df = parsed(
        spark,
        [
            make_request(url=url)
            for number in [*range(50), *repeated_ids]
            for url in make_templates_by_url(number)
        ],
    )
    template_counts = {
        row.template: row.requests for row in mine_url_templates(requests_df).collect()
    }
    assert template_counts == dict.fromkeys(make_templates_by_url(0).values(), 250)
    unseen_df = with_template(
        parsed(spark, [make_request(url=url) for url in make_templates_by_url(999)]),
        learn_vocabulary(requests_df),
    )
    assert dict(unseen_df.select("url", "template").collect()) == make_templates_by_url(
        999
    )


@pytest.mark.parametrize("count", [13, 200])
def test_frequent_and_rare_endpoints_keep_templates_regardless_of_cardinality(
    spark, count
):
    names = [f"name{number}" for number in range(count)]
    endpoint_counts = {f"/api/{name}": 1000 for name in names} | {"/checkout/done": 40}
    product_url_counts = {
        f"/product/{number}/{name}": 1000 for number, name in enumerate(names)
    }
    urls_df = make_df(
        spark,
        "url string, requests int",
        [*endpoint_counts.items(), *product_url_counts.items(), ("/api/probe", 1)],
    )
    templates_df = mine_url_templates(
        urls_df.select(F.explode(F.array_repeat("url", F.col("requests"))).alias("url"))
    )
    generalised_counts = {"/product/{number}/{text}": 1000 * count, "/api/{text}": 1}
    assert {
        row.template: row.requests for row in templates_df.collect()
    } == endpoint_counts | generalised_counts


def test_template_and_anomaly_models_count_every_edge_case_request(spark, odd_archive):
    requests_df = read_table(spark, odd_archive, "parsed_requests")
    for result_df in (
        mine_url_templates(requests_df),
        client_anomaly_scores(requests_df),
    ):
        assert (
            result_df.dropna().agg(F.sum("requests")).first()[0] == requests_df.count()
        )
