"""Base class for Structured Streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.session import scale_shuffle_partitions
from clicksieve.storage import files
from clicksieve.storage.scratch import save_table, scratch_scope
from clicksieve.storage.versions import VersionedTables

# Number of hash buckets per upserted table. Changing it breaks existing tables.
_NUM_BUCKETS = 16


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and outputs under ``root``.

    Restarting with the same root resumes from the checkpoint with exactly-once semantics.

    Attributes:
        replaced: Tables that are fully overwritten by each micro-batch.
        upserted: Tables in which each micro-batch rewrites only the affected partitions. For both
            kinds, a running job retains two versions and deletes older versions that it wrote.
    """

    replaced: tuple[str, ...] = ()
    upserted: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.tables = VersionedTables(spark, f"{root}/tables")

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def has_started(self) -> bool:
        """Return whether a checkpoint directory already exists under ``root``."""
        return files.exists(self.spark, f"{self.root}/checkpoints")

    def start(
        self, stream_df: DataFrame, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="5 minutes"``."""
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.root}/checkpoints/{name}"
            )
            for name, writer in self.writers(stream_df).items()
        ]

    def catch_up(self, stream_df: DataFrame) -> list[StreamingQuery]:
        """Process all available data, then stop the queries."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return queries

    def _append_to(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Append to ``root/name`` through Spark's exactly-once file sink."""
        return df.writeStream.format("parquet").option("path", f"{self.root}/{name}")

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def _commit_batches(
        self, df: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> DataStreamWriter:
        """Write each micro-batch as one commit to ``tables``, skipping those already committed."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                if not self.tables.apply(
                    f"batch-{batch_id}", lambda path: write_batch(batch_df, path)
                ):
                    # Consume a retried batch anyway: Spark only commits state when it is read.
                    batch_df.write.format("noop").mode("append").save()
            self.tables.retire(self.replaced, self.upserted)

        return df.writeStream.foreachBatch(commit_batch)

    def _upsert(
        self,
        commit_dir: str,
        table: str,
        schema: str,
        keys: Sequence[str],
        updates_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert the materialized ``updates_df`` and return all rows of the rewritten partitions.

        Rows are bucketed by the first key. For each updated key, ``merge`` reduces the existing
        row, if any, and its updates to a single row.
        """
        bucket = pmod(xxhash64(keys[0]), _NUM_BUCKETS).alias("bucket")
        affected_partitions = {
            f"bucket={bucket_id}"
            for (bucket_id,) in updates_df.select(bucket).distinct().collect()
        }
        target_df = scale_shuffle_partitions(
            self.tables.newest_partitions(table, schema, affected_partitions),
            updates_df,
        )
        matched_df, unchanged_df = (
            null_safe_join(target_df, updates_df, keys, how) for how in ("semi", "anti")
        )
        merged_df = (
            merge(union_by_name(matched_df, updates_df))
            .select("*", bucket)
            .hint("rebalance", "bucket")
        )
        output_df = union_by_name(unchanged_df.select("*", bucket), merged_df)
        return save_table(output_df, f"{commit_dir}/{table}", "bucket").drop("bucket")
