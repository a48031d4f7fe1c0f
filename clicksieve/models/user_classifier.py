"""Train on manual labels to score every user, including bots outside any detected group."""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from clicksieve.models import logistic
from clicksieve.models.features import build_user_features
from clicksieve.operators.joins import null_safe_join
from clicksieve.storage import files
from clicksieve.storage.publish import publishing
from clicksieve.storage.scratch import materialize

logger = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
MODEL_DIR = "user_model"
METRICS_FILE = "user_model_quality.json"


def split_by_time(holdout_start: float) -> Column:
    """Split by review time, since a production model is always evaluated on future labels."""
    is_train = col("reviewed_at") < timestamp_seconds(lit(holdout_start))
    return when(is_train, TRAIN).when(~is_train, TEST).otherwise(UNLABELLED)


def train_user_classifier(
    requests: DataFrame,
    labels: DataFrame,
    holdout_start: float,
    root: str,
    default_limit: str,
) -> DataFrame:
    """Train a model, publish it with its holdout metrics under ``root``, and score all users."""
    spark = requests.sparkSession
    features = build_user_features(requests, default_limit)
    users = materialize(
        null_safe_join(features, labels, ["user_id"], "left").withColumns(
            {"split": split_by_time(holdout_start), "weight": lit(1.0)}
        )
    )
    feature_cols = features.drop("user_id", "n_requests").columns
    with publishing(spark, root, MODEL_DIR) as staging_dir:
        model_path = f"{staging_dir}/{MODEL_DIR}"
        is_fitted = logistic.fit_and_save(
            users.filter(col("split") == TRAIN), feature_cols, model_path
        )
        scored = materialize(
            logistic.score(users, model_path if is_fitted else None).drop(*feature_cols)
        )
        metrics = {
            "test_auc": logistic.area_under_roc(scored.filter(col("split") == TEST))
        }
        files.write_text_file(
            spark,
            f"{staging_dir}/{METRICS_FILE}",
            json.dumps({"fitted": is_fitted, **metrics}),
        )
    logger.info("quality of the user classifier: %s", metrics)
    return scored.select("user_id", "split", "n_requests", "score")
