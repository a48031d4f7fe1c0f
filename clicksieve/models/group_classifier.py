"""Train a classifier to distinguish bot groups from flash crowds without fixed thresholds."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    log1p,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from clicksieve.functions.numbers import sum_if
from clicksieve.functions.times import DAY
from clicksieve.models import logistic
from clicksieve.models.user_classifier import TEST, TRAIN
from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.bots import CORRELATED, analyse_groups
from clicksieve.operators.detection import DetectionResult, detect_groups
from clicksieve.operators.evidence import EVIDENCE, group_evidence, member_stats
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.matrices import (
    FOCUSED,
    IDLE,
    build_condensed_cells,
    count_user_queries,
)
from clicksieve.operators.requests import suspect_requests
from clicksieve.operators.users import compute_user_rates, extract_user_values
from clicksieve.settings import Settings
from clicksieve.storage import files
from clicksieve.storage.publish import publishing
from clicksieve.storage.scratch import materialize

logger = logging.getLogger(__name__)

MODEL_DIR = "group_model"
METRICS_FILE = "group_model_quality.json"
# Groups are hashed into this many folds, one of which is held out for testing.
HOLDOUT_FOLDS = 3
FEATURES = (
    "kld",
    "focusness",
    "uniformity",
    "log_clicks_per_user",
    "log_queries_per_user",
    "log_account_days",
    "account_age_spread",
    *EVIDENCE,
)


def classify_groups(
    requests: DataFrame, labels: DataFrame, root: str, settings: Settings
) -> DataFrame:
    """Score each detected group with the expected fraction of bots among its members.

    Groups have no labels of their own, so each labelled member is one example with the features of
    its group. The train/test split assigns whole groups by their minimum member hash, which also
    keeps most groups of one botnet in the same split. The model is published under ``root`` with
    holdout metrics for both the model and the fixed rules. Falls back to the fixed rules unless
    the training data contains both classes.
    """
    spark = requests.sparkSession
    detection = detect_groups(requests, settings)
    split = when(pmod(F.min(xxhash64("user_id")), HOLDOUT_FOLDS) == 0, TEST).otherwise(
        TRAIN
    )
    splits = detection.members.groupBy(*GROUP).agg(split.alias("split"))
    groups = materialize(
        null_safe_join(group_features(requests, detection, settings), splits, GROUP)
    )
    label_counts = materialize(
        null_safe_join(detection.members.select(*MEMBERSHIP_KEYS), labels, ["user_id"])
        .groupBy(*GROUP, "is_bot")
        .agg(count("*").cast("double").alias("weight"))
    )
    with publishing(spark, root, MODEL_DIR) as staging_dir:
        model_path = f"{staging_dir}/{MODEL_DIR}"
        train_df = null_safe_join(
            label_counts, groups.filter(col("split") == TRAIN), GROUP
        )
        is_fitted = logistic.fit_and_save(train_df, FEATURES, model_path)
        prediction = (
            col("score") > logistic.NEUTRAL_PROBABILITY
            if is_fitted
            else _flagged_by_rules()
        )
        scored = logistic.score(groups, model_path if is_fitted else None)
        scored = materialize(scored.withColumn("is_bot_group", prediction))
        metrics = _compute_holdout_metrics(
            null_safe_join(label_counts, scored.filter(col("split") == TEST), GROUP)
        )
        files.write_text_file(
            spark,
            f"{staging_dir}/{METRICS_FILE}",
            json.dumps({"fitted": is_fitted, **metrics}),
        )
    logger.info("quality of the group classifier: %s", metrics)
    return scored.select(*GROUP, "n_users", "outcome", "split", "score", "is_bot_group")


def group_features(
    requests: DataFrame, detection: DetectionResult, settings: Settings
) -> DataFrame:
    """Return each detected group with its rule-based ``outcome`` and its ``FEATURES``."""
    members = detection.members
    member_requests = materialize(
        suspect_requests(requests, members, settings.default_limit)
    )
    cells = build_condensed_cells(
        members, count_user_queries(member_requests, settings.cutoff)
    )
    matrix_features = analyse_groups(cells, settings).groups.select(
        *GROUP,
        "outcome",
        "focusness",
        # Treat matrices that are focused or too small to decompose as fully uniform.
        coalesce("variance", lit(1.0)).alias("uniformity"),
        log1p(col("n_queries") / col("n_users")).alias("log_queries_per_user"),
    )
    user_rates = materialize(compute_user_rates(member_requests))
    log_account_days = when(col("tspan") >= 0, log1p(col("tspan") / DAY))
    age_features = (
        member_stats(members, user_rates)
        .groupBy(*GROUP)
        .agg(
            avg(log_account_days).alias("log_account_days"),
            stddev_pop(log_account_days).alias("account_age_spread"),
        )
    )
    log_clicks_per_user = log(col("cur_clicks") / col("n_users"))
    groups = detection.pairs.withColumn("log_clicks_per_user", log_clicks_per_user)
    for feature_df in (
        matrix_features,
        age_features,
        group_evidence(
            members, user_rates, materialize(extract_user_values(member_requests))
        ),
    ):
        groups = null_safe_join(groups, feature_df, GROUP, "left")
    groups = groups.fillna({"outcome": IDLE}).fillna(0.0)
    return groups.select(*GROUP, "n_users", "outcome", *FEATURES)


def _flagged_by_rules() -> Column:
    return col("outcome").isin(FOCUSED, CORRELATED)


def _compute_holdout_metrics(test_df: DataFrame) -> dict[str, float | None]:
    """Compute holdout ROC AUC and weighted accuracy for the model and the fixed rules."""

    def weighted_accuracy(prediction: Column) -> Column:
        return sum_if(prediction == col("is_bot"), "weight") / F.sum("weight")

    accuracies = test_df.agg(
        weighted_accuracy(col("is_bot_group")).alias("test_agreement"),
        weighted_accuracy(_flagged_by_rules()).alias("test_agreement_of_fixed_rules"),
    )
    baseline_df = test_df.withColumn("score", _flagged_by_rules().cast("double"))
    return {
        "test_auc": logistic.area_under_roc(test_df),
        "test_auc_of_fixed_rules": logistic.area_under_roc(baseline_df),
        **accuracies.first().asDict(),
    }
