"""Streaming ingestion: parse raw log lines and deduplicate redelivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from clicksieve.functions.numbers import sum_if
from clicksieve.functions.requests import VALID, is_on_time, total_clicks
from clicksieve.operators.joins import union_by_name
from clicksieve.operators.requests import REQUEST_FIELDS, filter_valid_requests
from clicksieve.plans.ingest import QUARANTINE_TABLE, REQUESTS_TABLE
from clicksieve.sources.log_files import parse_log_lines
from clicksieve.sources.tables import REQUEST_SCHEMA, SCHEMAS
from clicksieve.storage.publish import write_split
from clicksieve.streaming.feed import HEARTBEAT, filter_on_time_events
from clicksieve.streaming.job import StreamJob

_SOURCE_SCHEMA = "folder string, file_name string, status string"


class LogIngest(StreamJob):
    """Parses a stream of raw log lines. Each batch's requests and rejects are committed together."""

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        def write_batch(batch: DataFrame, commit_dir: str) -> None:
            write_split(
                batch,
                col("status") == VALID,
                commit_dir,
                (REQUESTS_TABLE, QUARANTINE_TABLE),
            )

        return {"ingest": self._commit_batches(parse_log_lines(feed), write_batch)}

    def requests(self) -> DataFrame:
        """Return the accepted requests."""
        return self.tables.appended(
            REQUESTS_TABLE, f"{_SOURCE_SCHEMA}, {REQUEST_SCHEMA}"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, with the rejection reason in ``status``."""
        return self.tables.appended(
            QUARANTINE_TABLE, f"{_SOURCE_SCHEMA}, raw_line string"
        )

    def result(self) -> DataFrame:
        """Return per-file ingestion metrics: accepted and rejected lines, clicks and time range."""
        is_accepted = col("status") == VALID
        return (
            union_by_name(
                self.requests().withColumn("n_clicks", total_clicks()),
                self.quarantine(),
            )
            .groupBy("folder", "file_name")
            .agg(
                count_if(is_accepted).alias("n_accepted"),
                count_if(~is_accepted).alias("n_rejected"),
                sum_if(is_accepted, "n_clicks").alias("n_clicks"),
                F.min("req_time").alias("first_time"),
                F.max("req_time").alias("last_time"),
            )
        )


class RequestDeduplicator(StreamJob):
    """Deduplicates on-time requests and appends all other valid rows to a side table.

    The state store keeps one SHA-256 digest per request until no on-time duplicate can arrive.
    """

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        digest = unhex(sha2(to_json(struct(*REQUEST_FIELDS)), 256))
        # Drop heartbeats only after deduplication, so state is still evicted when traffic pauses.
        events = filter_on_time_events(feed).withColumn("digest", digest)
        deduplicated = events.dropDuplicates(["event_time", "digest"]).filter(
            col("folder") != HEARTBEAT
        )
        return {
            "passed": self._append_to(deduplicated.select(*feed.columns), "passed"),
            "untimely": self._append_to(
                filter_valid_requests(feed).filter(~is_on_time()), "untimely"
            ),
        }

    def untimely(self) -> DataFrame:
        """Return the valid rows that arrived late or before their request time."""
        return self._appended("untimely", SCHEMAS["search_log"])

    def result(self) -> DataFrame:
        """Return the deduplicated requests with all their columns."""
        return self._appended("passed", SCHEMAS["search_log"])
