"""Models trained on the search log and manual review labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve.models import (
    anomalies,
    click_model,
    clustering,
    group_classifier,
    user_classifier,
)
from clicksieve.operators.requests import suspect_requests
from clicksieve.operators.verdicts import get_latest_user_labels
from clicksieve.queries.defaults import HOLDOUT_FROM, SETTINGS, resolve_output_dir
from clicksieve.settings import Settings
from clicksieve.sources.tables import Tables
from clicksieve.storage.publish import publish_table
from clicksieve.storage.scratch import materialize


def train_bot_classifier(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
    holdout_from: int = HOLDOUT_FROM,
) -> DataFrame:
    """Train on review labels before ``holdout_from`` and predict each user's bot probability."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    labels = get_latest_user_labels(tables.read("review_labels"))
    return user_classifier.train_user_classifier(
        tables.requests(), labels, holdout_from, output_dir, settings.default_limit
    )


def classify_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Train a classifier on members' review labels to distinguish bot groups from flash crowds."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    labels = get_latest_user_labels(tables.read("review_labels"))
    return group_classifier.classify_groups(
        tables.requests(), labels, output_dir, settings
    )


def score_user_anomalies(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compute an anomaly score for each current user, with historical users as the baseline."""
    requests = Tables(spark, data_dir).requests()
    return anomalies.score_anomalies(
        requests, resolve_output_dir(spark, output), settings
    )


def cluster_suspects(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Assign watchlisted users to six behavioural clusters and publish a summary of each."""
    tables = Tables(spark, data_dir)
    requests = suspect_requests(
        tables.requests(), tables.listed_users(), settings.default_limit
    )
    clustered = clustering.cluster_users(clustering.build_behavior_features(requests))
    publish_table(
        clustering.summarize_clusters(clustered),
        resolve_output_dir(spark, output),
        "clusters",
    )
    return clustered.select("user_id", "n_requests", "cluster_id", "distance")


def learn_click_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Fit a click model on historical impressions and compare current with expected clicks."""
    requests = Tables(spark, data_dir).requests()
    impressions = materialize(click_model.count_impressions(requests, settings.cutoff))
    model = click_model.fit_click_model(impressions.filter(~col("is_current")))
    model = click_model.save_click_model(model, resolve_output_dir(spark, output))
    return click_model.expected_clicks(impressions.filter("is_current"), model)
