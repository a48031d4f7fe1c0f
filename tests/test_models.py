"""Evaluate models on held-out labels or against a brute-force baseline."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from clicksieve.models import anomalies, clustering, user_classifier
from clicksieve.operators import communities
from clicksieve.operators.verdicts import get_latest_user_labels
from clicksieve.queries import accounts, detection_sql, learning, mining_sql
from clicksieve.queries.defaults import HOLDOUT_FROM
from clicksieve.sources.tables import Tables
from tests.builders import at, make_df, log, make_request
from tests.compare import collect_rows, run_sql, tuples

LABELS_SCHEMA = "user_id string, reviewed_at timestamp, is_bot boolean"


@pytest.fixture(scope="module")
def is_bot(spark, data_dir) -> dict[str, bool]:
    labels_df = get_latest_user_labels(Tables(spark, data_dir).read("review_labels"))
    return dict(tuples(labels_df, "user_id", "is_bot"))


def compute_roc_auc(rows: list[dict], is_bot: dict[str, bool]) -> float:
    bot_scores, human_scores = (
        np.array([row["score"] for row in rows if is_bot.get(row["user_id"]) is label])
        for label in (True, False)
    )
    return (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2


def test_user_classifier_on_held_out_labels(spark, data_dir, is_bot, tmp_path):
    predictions = collect_rows(
        learning.train_bot_classifier(spark, data_dir, output=str(tmp_path))
    )
    auc = compute_roc_auc(
        [row for row in predictions if row["split"] == "test"], is_bot
    )
    metrics = json.loads((tmp_path / user_classifier.METRICS_FILE).read_text())
    assert auc >= 0.85 and metrics["test_auc"] == pytest.approx(auc, abs=1e-3)
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        sum(row["n_requests"] for row in predictions)
        == Tables(spark, data_dir).requests().count()
    )


def test_held_out_labels_do_not_leak_into_single_class_training_set(spark, tmp_path):
    requests_df = log(
        spark,
        [
            make_request("a"),
            make_request("b", ip=None, created=None),
            make_request("c"),
        ],
    )
    labels = [("a", at(1), True), ("not in the log", at(1), False), ("b", at(5), False)]
    labels = make_df(spark, LABELS_SCHEMA, labels)
    predictions_df = user_classifier.train_user_classifier(
        requests_df, labels, 5, str(tmp_path), "10"
    )
    assert tuples(predictions_df) == [
        ("a", "train", 1, 0.5),
        ("b", "test", 1, 0.5),
        ("c", "unlabelled", 1, 0.5),
    ]


def test_group_classifier_is_no_worse_than_fixed_rules(spark, data_dir, tmp_path):
    groups = tuples(learning.classify_groups(spark, data_dir, output=str(tmp_path)))
    suspicious_members = run_sql(detection_sql.SUSPICIOUS_MEMBERS, data_dir)
    assert {group[:2] for group in groups} == {
        (row["query_text"], row["url"]) for row in suspicious_members
    }
    metrics = json.loads((tmp_path / "group_model_quality.json").read_text())
    assert metrics["test_auc"] >= metrics["test_auc_of_fixed_rules"]
    assert metrics["test_agreement"] >= metrics["test_agreement_of_fixed_rules"]


def test_group_classifier_auc_meets_baseline_on_largest_dataset(
    spark, data_dir, tmp_path
):
    """Only the largest dataset has enough held-out human labels to compare two rankings."""
    learning.classify_groups(
        spark, str(Path(data_dir).with_name("sf0.1")), output=str(tmp_path)
    )
    metrics = json.loads((tmp_path / "group_model_quality.json").read_text())
    assert metrics["test_auc"] >= max(0.7, metrics["test_auc_of_fixed_rules"])


def test_tuned_community_rule_generalizes_to_held_out_labels(spark, data_dir):
    communities_df = accounts.discover_user_communities(spark, data_dir)
    labels_df = get_latest_user_labels(Tables(spark, data_dir).read("review_labels"))
    is_train = user_classifier.split_by_time(HOLDOUT_FROM) == user_classifier.TRAIN
    rule = communities.tune_community_rule(communities_df, labels_df.filter(is_train))
    holdout_df = communities_df.withColumn("flagged", rule.holds()).join(
        labels_df.filter(~is_train), "user_id"
    )
    confusion_matrix = Counter(tuples(holdout_df, "flagged", "is_bot"))
    assert confusion_matrix[True, True] > 2 * max(
        confusion_matrix[True, False], confusion_matrix[False, True]
    )


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_MAX_STEPS", 1)
    schema = ", ".join(f"{name} double" for name in clustering.FEATURES)
    features_df = make_df(
        spark, schema, np.random.default_rng(0).random((200, 6)).tolist()
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        clustering.cluster_users(features_df)


def test_unsupervised_anomaly_scores_rank_bots_above_humans(spark, data_dir, is_bot):
    assert (
        compute_roc_auc(
            collect_rows(learning.score_user_anomalies(spark, data_dir)), is_bot
        )
        >= 0.8
    )


def test_anomaly_score_increments_as_tail_probability_halves(spark):
    schema = ", ".join(
        ["user_id string", *(f"{name} double" for name in anomalies.FEATURE_DIRECTIONS)]
    )

    def make_user(user_id, log_requests):
        default_features = dict.fromkeys(anomalies.FEATURE_DIRECTIONS, 0.0)
        return default_features | {"user_id": user_id, "log_requests": log_requests}

    baseline = anomalies.fit_baseline(
        make_df(spark, schema, [make_user("h", n) for n in range(1000)])
    )
    volumes = {"usual": 100, "busy": 900, "unseen": 1499, "worse": 2499}
    current_df = make_df(
        spark, schema, [make_user(*volume) for volume in volumes.items()]
    )
    assert tuples(anomalies.score_users(current_df, baseline)) == [
        ("busy", 3, "log_requests", False),
        ("unseen", anomalies.NUM_TAIL_QUANTILES + 1, "log_requests", True),
        ("usual", 0, None, False),
        ("worse", anomalies.NUM_TAIL_QUANTILES + 2, "log_requests", True),
    ]


def best_kmeans_cost(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest k-means cost over restarts initialized from random distinct points."""
    rng = np.random.default_rng(0)
    distinct_points = np.unique(points, axis=0)
    costs = []
    for _ in range(60):
        centroids = rng.choice(distinct_points, n_clusters, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_converges_with_near_optimal_cost(spark, data_dir):
    stats = run_sql(mining_sql.COMPUTE_USER_STATS, data_dir)
    points = np.array(
        [
            [row[rate] or 0 for rate in ("no_js_rate", "rss_rate", "limit_rate")]
            + [
                math.log(n)
                for n in (row["n_requests"], len(row["queries"]), 1 + len(row["ips"]))
            ]
            for row in stats
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    actual = {
        row["user_id"]: row
        for row in collect_rows(learning.cluster_suspects(spark, data_dir))
    }
    actual = [actual[row["user_id"]] for row in stats]

    cluster_ids, assignments = np.unique(
        [row["cluster_id"] for row in actual], return_inverse=True
    )
    centroids = np.array(
        [points[assignments == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments]
    assert set(cluster_ids) <= set(range(6))
    assert [row["distance"] for row in actual] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.99
    assert (assigned_distances**2).sum() <= 1.05 * best_kmeans_cost(points, 6)


@pytest.mark.parametrize("rates", [[], [0.1], [0.1, 0.1, 0.1, 0.7]], ids=str)
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, rates):
    schema = ", ".join(f"{name} double" for name in clustering.FEATURES)
    features_df = make_df(
        spark, schema, [(rate, 0.1, 0.1, 0.1, 0.1, 0.1) for rate in rates]
    )
    assignments = tuples(
        clustering.cluster_users(features_df), "cluster_id", "distance"
    )
    assert len({cluster for cluster, _ in assignments}) == len(set(rates))
    assert [distance for _, distance in assignments] == pytest.approx([0] * len(rates))
