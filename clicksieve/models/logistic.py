"""Logistic regression shared by the user and group classifiers.

The loss is convex and nothing is sampled, so the fit does not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

REG_PARAM = 0.01
NEUTRAL_PROBABILITY = 0.5


def fit_and_save(examples: DataFrame, feature_cols: Sequence[str], path: str) -> bool:
    """Fit a model on rows with ``is_bot`` and ``weight`` columns and save it to ``path``.

    Returns False without saving a model if either class is missing.
    """
    if not _has_both_labels(examples):
        return False
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=REG_PARAM, tol=1e-5)
    Pipeline(stages=[assembler, regression]).fit(_with_label(examples)).save(path)
    return True


def score(df: DataFrame, path: str | None) -> DataFrame:
    """Add ``score``: the bot probability from the model at ``path``, or 0.5 if ``path`` is None."""
    if path is None:
        return df.withColumn("score", lit(NEUTRAL_PROBABILITY))
    scored = PipelineModel.load(path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def area_under_roc(scored_examples: DataFrame) -> float | None:
    """Return the weighted ROC AUC, or None if either class is missing."""
    if not _has_both_labels(scored_examples):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight"
    )
    return evaluator.evaluate(_with_label(scored_examples))


def _has_both_labels(examples: DataFrame) -> bool:
    return tuple(examples.agg(F.min("is_bot"), F.max("is_bot")).first()) == (
        False,
        True,
    )


def _with_label(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", col("is_bot").cast("double"))
