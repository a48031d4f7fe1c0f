"""Ingest raw or unvalidated input into a table of valid rows and a quarantine table of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve.functions.requests import VALID
from clicksieve.operators.joins import spread
from clicksieve.operators.requests import add_validation_status
from clicksieve.session import run_concurrently
from clicksieve.sources.lines import ParseResult
from clicksieve.sources.log_files import FolderPaths, parse_log_lines, read_log_lines
from clicksieve.sources.tables import REQUEST_SCHEMA
from clicksieve.storage.publish import publish_split, publishing

REQUESTS_TABLE = "requests"
QUARANTINE_TABLE = "quarantine"


def ingest_logs(
    spark: SparkSession,
    history_paths: FolderPaths,
    current_paths: FolderPaths,
    root: str,
) -> ParseResult:
    """Parse both periods' JSON lines in one pass into ``root/requests`` and ``root/quarantine``."""
    return _publish(
        parse_log_lines(read_log_lines(spark, history_paths, current_paths)), root
    )


def validate_log(log_df: DataFrame, root: str) -> ParseResult:
    """Validate a typed log and split it into ``root/requests`` and ``root/quarantine``."""
    return _publish(add_validation_status(spread(log_df, "req_time")), root)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """Read the valid requests published under ``root``."""
    return spark.read.schema(f"{REQUEST_SCHEMA}, folder string").parquet(
        f"{root}/{REQUESTS_TABLE}"
    )


def publish_parsed(parsed: ParseResult, root: str, name: str) -> DataFrame:
    """Publish valid rows to ``root/name`` and rejected rows to ``root/name_rejects``."""
    spark = parsed.rows.sparkSession
    with publishing(spark, root, name) as staging:
        run_concurrently(
            spark,
            lambda: parsed.rows.write.parquet(f"{staging}/{name}"),
            lambda: parsed.rejects.write.parquet(f"{staging}/{name}_rejects"),
        )
    return spark.read.schema(parsed.rows.schema).parquet(f"{root}/{name}")


def _publish(validated_df: DataFrame, root: str) -> ParseResult:
    """Publish valid and quarantined rows.

    Partitioning by ``folder`` lets jobs that need only current data prune the history partition.
    """
    is_valid = col("status") == VALID
    return ParseResult(
        *publish_split(
            validated_df, is_valid, root, (REQUESTS_TABLE, QUARANTINE_TABLE), ["folder"]
        )
    )
