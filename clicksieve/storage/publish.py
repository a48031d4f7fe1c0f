"""Stage a job's outputs and publish them only after all writes succeed."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from clicksieve.storage import files
from clicksieve.storage.scratch import write_partitioned

ATTEMPTS_DIR = "_attempts"
DISCARDED_DIR = "_discarded"
REPLACED_DIR = "_replaced"


@contextmanager
def publishing(
    spark: SparkSession, root: str, job: str, last: str | None = None
) -> Iterator[str]:
    """Yield a staging directory whose entries are moved into ``root`` on success.

    If the block fails, the staging directory is deleted and ``root`` is unchanged. Files orphaned
    by a killed attempt of the same ``job`` are moved to ``_discarded``, and replaced outputs are
    backed up in ``_replaced``. The entry named ``last`` exists only while all others are published.
    """
    attempts_dir = f"{root}/{ATTEMPTS_DIR}/{job}"
    for orphan in files.list_names(spark, attempts_dir):
        files.move(
            spark, f"{attempts_dir}/{orphan}", f"{root}/{DISCARDED_DIR}/{job}/{orphan}"
        )
    with files.ManagedFolder(spark, attempts_dir) as attempt:
        yield attempt.path
        names = sorted(
            files.list_names(spark, attempt.path), key=lambda name: name == last
        )
        backup_dir = f"{root}/{REPLACED_DIR}/{files.generate_unique_name()}"
        for name in reversed(names):
            if files.exists(spark, f"{root}/{name}"):
                files.move(spark, f"{root}/{name}", f"{backup_dir}/{name}")
        for name in names:
            files.move(spark, f"{attempt.path}/{name}", f"{root}/{name}")


@contextmanager
def publishing_at(
    spark: SparkSession, targets: Mapping[str, str]
) -> Iterator[dict[str, str]]:
    """Like :func:`publishing`, but with a separate target path per output, on any file system.

    Yields a staging path for each name. The last target exists only while all others are
    published.
    """
    path_parts = {
        name: files.qualify_path(spark, path).rpartition("/")
        for name, path in targets.items()
    }
    with ExitStack() as stack:
        staging_dirs: dict[str, str] = {}
        for parent, _, entry in reversed(path_parts.values()):
            if parent not in staging_dirs:
                staging_dirs[parent] = stack.enter_context(
                    publishing(spark, parent, entry, last=entry)
                )
        yield {
            name: f"{staging_dirs[parent]}/{entry}"
            for name, (parent, _, entry) in path_parts.items()
        }
        parent, _, last = list(path_parts.values())[-1]
        if files.exists(spark, f"{parent}/{last}"):
            backup_path = (
                f"{parent}/{REPLACED_DIR}/{files.generate_unique_name()}/{last}"
            )
            files.move(spark, f"{parent}/{last}", backup_path)


def publish_table(df: DataFrame, root: str, name: str, *partition_by: str) -> DataFrame:
    """Publish ``df`` as the Parquet table ``root/name`` and read it back."""
    spark = df.sparkSession
    with publishing(spark, root, name) as staging:
        df.write.parquet(f"{staging}/{name}", partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(f"{root}/{name}").select(*df.columns)


def write_split(
    df: DataFrame,
    condition: Column,
    output_dir: str,
    table_names: tuple[str, str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write two tables in one pass: rows that match ``condition``, and all others."""
    spark = df.sparkSession
    routed = df.withColumn(
        "route", when(condition, table_names[0]).otherwise(table_names[1])
    )
    with files.ManagedFolder(spark, output_dir) as staging:
        write_partitioned(routed, f"{staging.path}/rows", "route", *partition_by)
        for name in table_names:
            partition_path = f"{staging.path}/rows/route={name}"
            if files.exists(spark, partition_path):
                files.move(spark, partition_path, f"{output_dir}/{name}")
            else:
                df.limit(0).write.parquet(f"{output_dir}/{name}")


def publish_split(
    df: DataFrame,
    condition: Column,
    root: str,
    table_names: tuple[str, str],
    partition_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Publish the two tables written by :func:`write_split` and read them back."""
    spark = df.sparkSession
    with publishing(spark, root, table_names[0]) as staging:
        write_split(df, condition, staging, table_names, partition_by)
    matched, unmatched = (
        spark.read.schema(df.schema).parquet(f"{root}/{name}") for name in table_names
    )
    return matched, unmatched
