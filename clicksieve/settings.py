"""Detection parameters and per-task size limits."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

MAX_TASK_ROWS = "spark.clicksieve.maxTaskRows"
MAX_TASK_BYTES = "spark.clicksieve.maxTaskBytes"


@dataclass(frozen=True)
class Settings:
    """Detection parameters. The four ``min_`` thresholds on scores and users are exclusive.

    Attributes:
        cutoff: Epoch second at which history ends and the current period begins.
        smoothing: Historical click share assigned to a result with no historical clicks.
        min_kld: KL divergence that a query must exceed to be anomalous.
        min_users: Number of distinct current users that a group must exceed.
        min_focusness: Share of traffic from single-query users above which a group is focused.
        min_variance: Share of variance explained by one pattern above which a matrix is correlated.
        min_matrix_dim: Minimum number of both users and queries required to decompose a matrix.
        top_queries: Number of queries reported for each correlated group.
        default_limit: Default page size requested by browsers, as it appears in the log.
    """

    cutoff: float
    smoothing: float = 0.001
    min_kld: float = 0.05
    min_users: int = 1000
    min_focusness: float = 0.9
    min_variance: float = 0.6
    min_matrix_dim: int = 3
    top_queries: int = 100
    default_limit: str = "10"

    def __post_init__(self) -> None:
        for name in ("cutoff", "smoothing", "min_kld", "min_focusness", "min_variance"):
            value = getattr(self, name)
            self._require(
                name, isinstance(value, int | float) and math.isfinite(value), "finite"
            )
        self._require("smoothing", 0 < self.smoothing < 1, "above 0 and below 1")
        for name in ("min_focusness", "min_variance"):
            self._require(name, 0 <= getattr(self, name) <= 1, "between 0 and 1")
        for name, minimum in (
            ("min_users", 0),
            ("min_matrix_dim", 1),
            ("top_queries", 1),
        ):
            value = getattr(self, name)
            self._require(
                name,
                isinstance(value, int) and value >= minimum,
                f"an integer >= {minimum}",
            )
        self._require("default_limit", isinstance(self.default_limit, str), "text")

    def _require(self, name: str, is_valid: bool, expectation: str) -> None:
        if not is_valid:
            raise ValueError(
                f"{name} must be {expectation}, got {getattr(self, name)!r}"
            )


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group's matrix, ranking or line that a task may process.

    Larger inputs are distributed across the cluster. The limit affects performance, not results.
    """
    return _get_limit(spark, MAX_TASK_ROWS, 1_000_000)


def get_max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum compressed bytes per task when joining or aggregating a large table.

    The data is about ten times larger in memory. The limit affects performance, not results.
    """
    return _get_limit(spark, MAX_TASK_BYTES, 16 << 20)


def _get_limit(spark: SparkSession, key: str, default: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, got {value}")
    return value
