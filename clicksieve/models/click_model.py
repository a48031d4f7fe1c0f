"""A position-based click model: a result is clicked if it is both examined and attractive.

The model is fitted by expectation maximization (EM). A result's attractiveness (``appeal``) depends
only on its own impressions and on the ``MAX_POSITION`` examination probabilities. Each iteration is
therefore one scan of a compact table that returns just those probabilities, and attractiveness is
never shuffled or stored between iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    least,
    lit,
    posexplode,
)

from clicksieve.functions.requests import entry_click_count, is_current
from clicksieve.operators import GROUP
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.packing import sorted_list
from clicksieve.storage.publish import publishing
from clicksieve.storage.scratch import materialize

# Later positions are clamped to this one.
MAX_POSITION = 10
PRIOR = 0.5


@dataclass(frozen=True)
class ClickModel:
    """Examination probability per position and attractiveness (``appeal``) per historical result."""

    examination: list[float]
    appeals: DataFrame


def count_impressions(requests: DataFrame, cutoff: float) -> DataFrame:
    """Count impressions and clicked impressions for each result, by period and position."""
    position = least(col("index") + 1, lit(MAX_POSITION)).alias("position")
    return (
        requests.select(
            "query_text", "req_time", posexplode("results").alias("index", "entry")
        )
        .filter(col("entry.url").isNotNull())
        .groupBy(
            "query_text", "entry.url", is_current(cutoff).alias("is_current"), position
        )
        .agg(
            count("*").alias("n_shown"),
            count_if(entry_click_count(col("entry")) > 0).alias("n_clicked"),
        )
    )


def fit_click_model(history: DataFrame, n_iterations: int = 10) -> ClickModel:
    """Fit the model to historical rows of :func:`count_impressions`.

    Applies Laplace smoothing with a pseudocount of one click in two impressions.
    """
    results = history.groupBy(*GROUP).agg(
        sorted_list("position", "n_shown", "n_clicked").alias("record")
    )
    # Identical records have the same attractiveness, and the long tail has few distinct records.
    record_counts = materialize(results.groupBy("record").count())
    exam_history = [[PRIOR] * MAX_POSITION]
    for _ in range(n_iterations):
        exam_history.append(_update_examination(record_counts, exam_history))
    return ClickModel(
        exam_history[-1],
        results.select(
            *GROUP, _estimate_attractiveness(exam_history[:-1]).alias("appeal")
        ),
    )


def save_click_model(model: ClickModel, root: str) -> ClickModel:
    """Publish the ``examination`` and ``appeals`` tables, and return the model backed by them."""
    spark = model.appeals.sparkSession
    exam_probs = posexplode(lit(model.examination)).alias("index", "examination")
    examination = spark.range(1, numPartitions=1).select(exam_probs)
    examination = examination.select(
        (col("index") + 1).alias("position"), "examination"
    )
    with publishing(spark, root, "click_model") as staging:
        examination.write.parquet(f"{staging}/examination")
        model.appeals.write.parquet(f"{staging}/appeals")
    attractiveness = spark.read.schema(model.appeals.schema).parquet(f"{root}/appeals")
    return ClickModel(model.examination, attractiveness)


def expected_clicks(impressions: DataFrame, model: ClickModel) -> DataFrame:
    """Return each result's impressions, observed clicks and expected clicks under the model."""
    examined = col("n_shown") * element_at(lit(model.examination), col("position"))
    results = impressions.groupBy(*GROUP).agg(
        F.sum("n_shown").alias("n_shown"),
        F.sum("n_clicked").alias("n_clicked"),
        F.sum(examined).alias("examined"),
    )
    results = null_safe_join(results, model.appeals, GROUP, "left").fillna(
        {"appeal": PRIOR}
    )
    expected = (col("appeal") * col("examined")).alias("expected_clicks")
    return results.select(*GROUP, "appeal", "n_shown", "n_clicked", expected)


def _update_examination(
    record_counts: DataFrame, exam_history: list[list[float]]
) -> list[float]:
    """Run one EM update of the examination probabilities, given their values at each prior step."""
    entry, n_results = col("entry"), col("count")
    examination = element_at(expr(_to_sql_array(exam_history[-1])), entry["position"])
    expected_count = _expected_event_count(entry, examination, col("appeal"))
    exam_probs = dict(
        record_counts.withColumn("appeal", _estimate_attractiveness(exam_history[:-1]))
        .withColumn("entry", explode("record"))
        .groupBy("entry.position")
        .agg(
            (1 + F.sum(n_results * expected_count))
            / (2 + F.sum(n_results * entry["n_shown"]))
        )
        .collect()
    )
    return [exam_probs.get(position, PRIOR) for position in range(1, MAX_POSITION + 1)]


def _estimate_attractiveness(exam_history: list[list[float]]) -> Column:
    """Estimate a ``record``'s attractiveness with one EM update per element of ``exam_history``."""

    def em_step(attractiveness: Column, examination: Column) -> Column:
        def add_expected_count(acc: Column, entry: Column) -> Column:
            return acc + _expected_event_count(
                entry, attractiveness, element_at(examination, entry["position"])
            )

        smoothed_impressions = aggregate(
            "record", lit(2.0), lambda acc, entry: acc + entry["n_shown"]
        )
        return aggregate("record", lit(1.0), add_expected_count) / smoothed_impressions

    if not exam_history:
        return lit(PRIOR)
    return aggregate(
        expr(f"array({', '.join(map(_to_sql_array, exam_history))})"),
        lit(PRIOR),
        em_step,
    )


def _expected_event_count(entry: Column, p_event: Column, p_other: Column) -> Column:
    """Return the expected number of impressions in which the event with ``p_event`` occurred."""
    n_unclicked = entry["n_shown"] - entry["n_clicked"]
    return entry["n_clicked"] + n_unclicked * p_event * (1 - p_other) / (
        1 - p_event * p_other
    )


def _to_sql_array(values: list[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"
