"""Unsupervised anomaly scoring of current users against a historical baseline.

The model is the tail of each feature's historical distribution. A user's surprisal increases by one
bit each time the fraction of historical users who were as extreme halves, so every score can be
broken down by feature. Beyond the highest quantile, another bit is added each time the excess
doubles, so that the most extreme users can still be ranked.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    greatest,
    lit,
    log2,
    percentile_approx,
    struct,
    when,
)

from clicksieve.functions.requests import is_current
from clicksieve.models.features import build_user_features
from clicksieve.settings import Settings
from clicksieve.storage import files
from clicksieve.storage.publish import publishing
from clicksieve.storage.scratch import materialize

MODEL_FILE = "anomaly_model.json"
NUM_TAIL_QUANTILES = 10
FALSE_ALARM_RATE = 0.01

# The features that are scored, with the direction in which each is suspicious.
FEATURE_DIRECTIONS = {
    "log_requests": 1,
    "no_js_rate": 1,
    "rss_rate": 1,
    "limit_rate": 1,
    "no_agent_rate": 1,
    "log_clicks_per_request": 1,
    "log_ip_variety": 1,
    "log_ip_audience": 1,
    "log_signup_audience": 1,
    "log_account_days": -1,
}


@dataclass(frozen=True)
class Baseline:
    """Tail quantiles and alert threshold fitted on historical users.

    Attributes:
        ladders: For each signed feature, the quantiles exceeded by 1/2, 1/4, 1/8 ... of the users.
        alert_above: The score threshold exceeded by only ``FALSE_ALARM_RATE`` of those users.
    """

    ladders: dict[str, list[float]]
    alert_above: float


def fit_baseline(features: DataFrame) -> Baseline:
    """Fit a baseline to materialized historical user features. With no rows, every score is 0."""
    percentiles = [1 - 0.5**bits for bits in range(1, NUM_TAIL_QUANTILES + 1)]
    row = features.agg(
        *(
            percentile_approx(col(name) * sign, percentiles)
            for name, sign in FEATURE_DIRECTIONS.items()
        )
    ).first()
    tail_quantiles = {
        name: values or [] for name, values in zip(FEATURE_DIRECTIONS, row, strict=True)
    }
    scores = _with_surprisal(features, tail_quantiles)
    threshold = scores.agg(percentile_approx("score", 1 - FALSE_ALARM_RATE)).first()[0]
    return Baseline(tail_quantiles, threshold or 0.0)


def score_users(features: DataFrame, baseline: Baseline) -> DataFrame:
    """Return each user's ``score`` in bits, top contributing feature and ``anomalous`` flag."""
    scores = _with_surprisal(features, baseline.ladders)
    return scores.withColumn("anomalous", col("score") > baseline.alert_above)


def score_anomalies(requests: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Fit a baseline to historical requests, publish it under ``root`` and score current users."""
    spark = requests.sparkSession
    in_current_period = is_current(settings.cutoff)
    history = materialize(
        build_user_features(requests.filter(~in_current_period), settings.default_limit)
    )
    baseline = fit_baseline(history)
    with publishing(spark, root, "anomaly_model") as staging:
        files.write_text_file(
            spark, f"{staging}/{MODEL_FILE}", json.dumps(asdict(baseline))
        )
    return score_users(
        build_user_features(requests.filter(in_current_period), settings.default_limit),
        baseline,
    )


def _with_surprisal(
    features: DataFrame, tail_quantiles: dict[str, list[float]]
) -> DataFrame:
    def compute_surprisal(name: str) -> Column:
        quantiles = tail_quantiles[name]
        value = col(name) * FEATURE_DIRECTIONS[name]
        if not quantiles:
            return lit(0.0)
        excess = greatest(value - quantiles[-1], lit(0.0)) / (
            quantiles[-1] - quantiles[0] or 1.0
        )
        return array_size(F.filter(lit(quantiles), lambda q: value > q)) + log2(
            1 + excess
        )

    surprisals = features.select(
        "user_id", *(compute_surprisal(name).alias(name) for name in tail_quantiles)
    )
    score = sum(col(name) for name in tail_quantiles)
    top_feature = greatest(
        *(
            struct(col(name).alias("bits"), lit(name).alias("name"))
            for name in tail_quantiles
        )
    )
    return surprisals.select(
        "user_id",
        score.alias("score"),
        when(score > 0, top_feature["name"]).alias("top_feature"),
    )
