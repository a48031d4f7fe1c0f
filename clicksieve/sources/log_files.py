"""Read raw search logs, one JSON request per line, from the history and current folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clicksieve.functions.requests import CURRENT, HISTORY, VALID, request_status
from clicksieve.sources.lines import with_json_record
from clicksieve.storage import files

FolderPaths = str | list[str]

UNPARSABLE = "unparsable"

# Scalars are read as strings because the logs quote numbers inconsistently.
LOG_LINE_SCHEMA = (
    "time: string, query: string, user: struct<id: string, created: string>,"
    " result: array<struct<url: string, clicks: array<string>>>,"
    " ip: string, ua: string, rss: string, limit: string, js_events: string"
)
_DECIMAL_PATTERN = r"\A\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"


def with_source_columns(lines: DataFrame, folder: str) -> DataFrame:
    """Tag each line of a batch or streaming text source with its folder and file name."""
    return lines.select(
        lit(folder).alias("folder"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("raw_line"),
    )


def read_log_lines(
    spark: SparkSession, history: FolderPaths, current: FolderPaths
) -> DataFrame:
    """Read all lines from the history and current folders, including duplicates."""
    history_lines = with_source_columns(
        spark.read.text(history, recursiveFileLookup=True), HISTORY
    )
    current_lines = with_source_columns(
        spark.read.text(current, recursiveFileLookup=True), CURRENT
    )
    return history_lines.unionByName(current_lines)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add the typed request fields and a ``status`` of either 'valid' or the rejection reason.

    ``raw_line`` is kept for invalid lines only.
    """
    record = col("record")
    fields = {
        "query_text": record["query"],
        "req_time": when(
            record["time"].rlike(_DECIMAL_PATTERN), record["time"].try_cast("double")
        ),
        "user_id": record["user"]["id"],
        "created": record["user"]["created"].try_cast("bigint"),
        "results": record["result"],
        "ip": record["ip"],
        "ua": record["ua"],
        "rss": record["rss"],
        "page_limit": record["limit"],
        "js_events": record["js_events"].try_cast("bigint"),
    }
    return (
        with_json_record(lines, col("raw_line"), LOG_LINE_SCHEMA)
        .withColumns(fields)
        .withColumn(
            "status", when(record.isNull(), UNPARSABLE).otherwise(request_status())
        )
        .withColumn("raw_line", when(col("status") != VALID, col("raw_line")))
        .drop("record")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unmodified, each with its rejection ``reason``."""
    rejects = parse_log_lines(lines).filter(col("status") != VALID)
    return rejects.select(*lines.columns, col("status").alias("reason"))


def restore_log_folders(lines: DataFrame, path: str) -> tuple[str, str]:
    """Write archived lines back to text files, and return the history and current folder paths."""
    lines.select("folder", "raw_line").write.partitionBy("folder").text(path)
    history = f"{path}/folder={HISTORY}"
    current = f"{path}/folder={CURRENT}"
    for folder in (history, current):
        files.make_folder(lines.sparkSession, folder)
    return history, current
