"""Tests that sketches stay within their error bounds and models beat their baselines on held-out data."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from shelfstream.plans.delivery.queries import approx_ack_latency
from shelfstream.plans.models import queries as models
from shelfstream.plans.monitoring.queries import approx_active_brands, approx_hot_keys
from shelfstream.plans.registry import discover_queries
from shelfstream.sources.readers import load_table
from tests.builders import add_file, at, event, message
from tests.results import assert_same_rows, collect_rows, select, get_reference_sql

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_ack_latency_percentiles(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT subscription_name, list_sort(list(floor((epoch_us(acked_at) - epoch_us(publish_time)) / 1000))) AS ms
        FROM attempts JOIN messages USING (message_id) WHERE acks > 0 GROUP BY 1""",
    )
    estimates = {
        row["subscription_name"]: row
        for row in collect_rows(approx_ack_latency(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for name, latencies in map(dict.values, exact):
        count = len(latencies)
        assert estimates[name]["message_count"] == count
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            within_tolerance = [
                ms
                for rank, ms in enumerate(latencies, 1)
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]
            assert estimates[name][column] in within_tolerance


def test_active_brands(spark, data_dir):
    edits = select(
        data_dir,
        "SELECT publish_time::DATE AS day, brand_id FROM topic_events WHERE brand_id IS NOT NULL",
    )
    rows = collect_rows(approx_active_brands(spark, data_dir))
    assert sorted(row["publish_day"] for row in rows) == sorted(
        {edit["day"] for edit in edits}
    )
    for row in rows:
        for column, window_days in {"day_brands": 1, "week_brands": 7}.items():
            brands = {
                edit["brand_id"]
                for edit in edits
                if 0 <= (row["publish_day"] - edit["day"]).days < window_days
            }
            assert row[column] == pytest.approx(len(brands), rel=0.05, abs=2)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = {
        "hot": 30_000,
        "warm": 200,
        "cool": 99,
        None: 500,
        **{f"B-{n}": 1 for n in range(69_701)},
    }
    add_file(
        tmp_path,
        "inbound_messages",
        [{"ordering_key": key} for key in Counter(counts).elements()],
    )
    rows = collect_rows(approx_hot_keys(spark, str(tmp_path)))
    assert {row["ordering_key"] for row in rows} == {"hot", "warm"}
    for row in rows:
        assert row["estimated_rows"] == pytest.approx(
            counts[row["ordering_key"]], abs=100
        )
        assert row["total_rows"] == 100_000


def test_category_classifier_beats_majority_class_baseline(spark, small_dir):
    rows = collect_rows(models.predict_brand_category(spark, small_dir))
    label_counts = Counter(
        row["brand_category"] for row in rows if row["brand_category"] is not None
    )
    correct_count = sum(
        row["predicted_category"] == row["brand_category"] for row in rows
    )
    assert len(rows) == len(select(small_dir, "SELECT brand_id FROM current_brands"))
    assert all(
        row["predicted_category"] in label_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    assert (correct_count - max(label_counts.values())) / label_counts.total() >= 0.25


def test_category_classifier_has_no_label_leakage(spark, tmp_path):
    brands = [
        event(brandId=f"B-{n}", brandCategory=f"own-{n}", segments=[f"S-{n}"])
        for n in range(30)
    ]
    add_file(
        tmp_path,
        "inbound_messages",
        [message(str(n), n, brand) for n, brand in enumerate(brands)],
    )
    rows = collect_rows(models.predict_brand_category(spark, str(tmp_path)))
    assert all(
        row["predicted_category"] not in (None, row["brand_category"]) for row in rows
    )


def test_brand_clusters_are_compact_and_deterministic(spark, small_dir):
    rows = collect_rows(models.cluster_brand_operations(spark, small_dir))
    features = np.array(
        [[row[name] for name in models.OPERATING_FIELDS] for row in rows]
    )
    points = (features - features.mean(0)) / features.std(0)
    clusters = np.array([row["cluster_id"] for row in rows])
    distances = np.linalg.norm(
        points - [points[clusters == cluster].mean(0) for cluster in clusters], axis=1
    )
    assert set(clusters) == set(range(5))
    assert [row["distance"] for row in rows] == pytest.approx(distances)
    assert np.square(distances).sum() <= np.square(points).sum() / 4
    assert_same_rows(
        collect_rows(models.cluster_brand_operations(spark, small_dir)), rows
    )


def test_identical_brands_share_one_cluster(spark, tmp_path):
    add_file(
        tmp_path,
        "inbound_messages",
        [message(str(n), n, event(brandId=f"B-{n}")) for n in range(3)],
    )
    rows = collect_rows(models.cluster_brand_operations(spark, str(tmp_path)))
    assert [(row["cluster_id"], row["distance"]) for row in rows] == [(0, 0.0)] * 3


def test_failed_deliveries_get_higher_risk_scores(spark, large_dir):
    rows = collect_rows(models.predict_delivery_failure(spark, large_dir))
    positive_scores, negative_scores = (
        np.array([row["risk"] for row in rows if row["failed"] is label])
        for label in (True, False)
    )
    assert all(0 <= row["risk"] <= 1 for row in rows)
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75


def test_forecast_beats_mean_baseline(spark, large_dir):
    messages_df = load_table(spark, large_dir, "inbound_messages")
    publish_times = dict(
        messages_df.selectExpr("message_id", "unix_seconds(publish_time)").collect()
    )
    start_hour = models.FORECAST_START.timestamp() // 3600
    hourly_counts = Counter(seconds // 3600 for seconds in publish_times.values())
    historical_mean = sum(
        count for hour, count in hourly_counts.items() if hour < start_hour
    ) / (start_hour - min(hourly_counts))
    rows = collect_rows(models.forecast_topic_load(spark, large_dir))
    assert sorted(row["hour_start"] for row in rows) == [
        models.FORECAST_START + timedelta(hours=n) for n in range(168)
    ]
    assert all(
        row["actual"] == hourly_counts[row["hour_start"].timestamp() // 3600]
        for row in rows
    )
    forecast_error = sum(abs(row["forecast"] - row["actual"]) for row in rows)
    assert forecast_error <= 0.7 * sum(
        abs(historical_mean - row["actual"]) for row in rows
    )


def test_forecast_week_is_excluded_from_training(spark, tmp_path):
    add_file(
        tmp_path,
        "inbound_messages",
        [message(str(n), 22 * MINUTES_PER_DAY + n, {}) for n in range(100)],
    )
    assert {
        row["forecast"]
        for row in collect_rows(models.forecast_topic_load(spark, str(tmp_path)))
    } == {0.0}


def test_anomalies_are_flagged_per_source_system(spark, tmp_path):
    def build_messages(system: str, day: int, rating: float) -> list[dict]:
        payload = event(
            sourceSystem=system,
            qualityRating=rating,
            eventTimestamp=at(day * MINUTES_PER_DAY).isoformat(),
        )
        return [
            message(f"{system}-{day}-{n}", day * MINUTES_PER_DAY, payload)
            for n in range(150)
        ]

    normal_messages = (
        build_messages("STARS", 0, 3.5)
        + build_messages("STARS", 1, 4.5)
        + build_messages("PERCENT", 0, 70)
        + build_messages("PERCENT", 3, 90)
    )
    anomalous_messages = build_messages("STARS", 3, 90)
    add_file(tmp_path, "inbound_messages", normal_messages + anomalous_messages)
    scored = collect_rows(models.flag_unusual_events(spark, str(tmp_path)))
    flagged = [row for row in scored if row["is_unusual"]]
    assert len(scored) == len(normal_messages + anomalous_messages)
    assert sorted(row["message_id"] for row in flagged) == sorted(
        row["message_id"] for row in anomalous_messages
    )
    assert {(*row["odd_traits"], row["baseline_events"]) for row in flagged} == {
        ("quality_rating is about +1e1", 300)
    }


def test_new_source_system_falls_back_to_global_baseline(spark, tmp_path, small_dir):
    payloads = [event(sourceSystem="OLD")] * 20 + [
        event(sourceSystem="NEW"),
        event(sourceSystem=None, status="???"),
    ]
    add_file(
        tmp_path,
        "inbound_messages",
        [message(str(n), 0, payload) for n, payload in enumerate(payloads)],
    )
    rows = collect_rows(models.flag_unusual_events(spark, str(tmp_path)))
    assert {(row["baseline"], row["baseline_events"]) for row in rows} == {
        ("all systems", 22)
    }
    assert {row["message_id"]: row["odd_traits"] for row in rows if row["score"]} == {
        "21": ["status is ???"]
    }
    assert models.flag_unusual_events(spark, small_dir).count() == len(
        select(small_dir, "SELECT 1 FROM topic_events")
    )


def test_category_classifier_supports_high_cardinality_labels(spark, tmp_path):
    brands = [
        event(
            brandId=f"B-{n}", brandCategory=f"kind-{n % 210}", segments=[f"S-{n % 210}"]
        )
        for n in range(2_520)
    ]
    add_file(
        tmp_path,
        "inbound_messages",
        [message(str(n), n, brand) for n, brand in enumerate(brands)],
    )
    rows = collect_rows(models.predict_brand_category(spark, str(tmp_path)))
    assert (
        len(
            {
                row["brand_category"]
                for row in rows
                if row["predicted_category"] == row["brand_category"]
            }
        )
        == 210
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in discover_queries().items()
        if not get_reference_sql(query)
    ],
)
def test_queries_handle_empty_tables(spark, empty_dir, name):
    expected = models.FORECAST_HOURS if name == "forecast_topic_load" else 0
    assert len(collect_rows(discover_queries()[name](spark, empty_dir))) == expected


def test_categories_and_confidences_match_brute_force_naive_bayes(spark, tmp_path):
    rng = random.Random(3)
    brands = {
        f"B-{n}": (f"kind-{rng.randrange(9)}", rng.sample("abcdefghijklmno", n % 4))
        for n in range(60)
    }
    states = [
        {"brandId": brand_id, "brandCategory": label, "segments": terms}
        for brand_id, (label, terms) in brands.items()
    ]
    add_file(
        tmp_path,
        "inbound_messages",
        [message(str(n), n, {"brand": state}) for n, state in enumerate(states)],
    )
    predictions_df = models.predict_brand_category(spark, str(tmp_path))
    rows = predictions_df.selectExpr(
        "*", "pmod(xxhash64(brand_id), 5) AS fold"
    ).collect()
    vocab_size = len({term for _, terms in brands.values() for term in terms}) + 1
    for row in rows:
        training_set, scores = [
            brands[other.brand_id] for other in rows if other.fold != row.fold
        ], {}
        for category, class_count in Counter(
            label for label, _ in training_set
        ).items():
            term_counts = Counter(
                term
                for label, terms in training_set
                if label == category
                for term in terms
            )
            likelihoods = [
                (term_counts[term] + 1) / (term_counts.total() + vocab_size)
                for term in brands[row.brand_id][1]
            ]
            scores[category] = class_count * math.prod(likelihoods)
        assert scores[row.predicted_category] == pytest.approx(max(scores.values()))
        assert row.confidence == pytest.approx(
            max(scores.values()) / sum(scores.values())
        )
