"""Decompositions beyond the leading component, for exploring how many bot scripts are active."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, min_by, posexplode, struct

from clicksieve.functions.linalg import VALUE_TOLERANCE
from clicksieve.functions.numbers import snap_to_zero
from clicksieve.operators import GROUP
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.matrices import summarise_groups, add_cell_weights
from clicksieve.operators.slabs import decompose_distributed
from clicksieve.operators.spectral import compute_top_components
from clicksieve.storage.scratch import materialize_with_metric

# Singular values below this fraction of the largest are rounding noise.
ZERO_TOLERANCE = 1e-5


def compute_top_singular_values(cells: DataFrame, min_dim: int) -> DataFrame:
    """Compute the two largest singular values of each group's matrix of submission counts."""
    weighted_cells = add_cell_weights(cells, by_submits=True)
    squared_norms = weighted_cells.groupBy(*GROUP).agg(
        F.sum("squares").alias("squared_norm")
    )
    matrices = summarise_groups(cells).filter(least("n_users", "n_queries") >= min_dim)
    matrices, max_cells = materialize_with_metric(
        null_safe_join(matrices, squared_norms, GROUP), F.max("n_cells")
    )
    sigma1, sigma2 = (F.max(col("sigmas")[index]) for index in range(2))
    eligible_cells = null_safe_join(weighted_cells, matrices, GROUP, "semi")
    sigmas = (
        compute_top_components(eligible_cells, GROUP, 2, VALUE_TOLERANCE, max_cells)
        .groupBy(*GROUP)
        .agg(
            sigma1.alias("sigma1"),
            snap_to_zero(sigma2, sigma1 * ZERO_TOLERANCE).alias("sigma2"),
        )
    )
    return null_safe_join(matrices, sigmas, GROUP).select(
        *GROUP,
        "n_users",
        "n_queries",
        "sigma1",
        "sigma2",
        (F.pow("sigma1", 2) / col("squared_norm")).alias("variance1"),
        (F.pow("sigma2", 2) / col("squared_norm")).alias("variance2"),
    )


def compute_global_loadings(requests: DataFrame, n_components: int = 5) -> DataFrame:
    """Compute each query's loadings on the top components of the binary matrix of all users."""
    cells = requests.select("user_id", col("query_text").alias("cell_query")).distinct()
    cells = cells.withColumns({"matrix": lit(0).cast("long"), "weight": lit(1.0)})
    cells, n_cells = materialize_with_metric(cells, count("*"))
    sigma = col("sigmas")[col("index")]
    return (
        decompose_distributed(cells, n_components, VALUE_TOLERANCE)
        .select("*", posexplode("loadings").alias("index", "loading"))
        .filter(sigma >= col("sigmas")[0] * ZERO_TOLERANCE)
        .select(
            (col("index") + 1).alias("component"),
            sigma.alias("sigma"),
            (sigma * sigma / n_cells).alias("variance"),
            col("cell_query").alias("query_text"),
            "loading",
        )
    )


def describe_components(loadings: DataFrame) -> DataFrame:
    """Return each :func:`compute_global_loadings` component's top query by absolute loading."""
    top_query = min_by("query_text", struct(-F.abs("loading"), "query_text"))
    return loadings.groupBy("component", "sigma", "variance").agg(
        top_query.alias("top_query")
    )
