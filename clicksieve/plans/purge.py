"""Remove cleared accounts and their search histories from a completed mining run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from clicksieve.operators import GROUP
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.users import UserStats
from clicksieve.plans import datasets, stages
from clicksieve.plans.datasets import Paths, RunFolder
from clicksieve.plans.mining import STAGES, MiningRun
from clicksieve.plans.stages import Counts
from clicksieve.sources.dictionary_files import parse_dictionary_entries
from clicksieve.storage import files
from clicksieve.storage.publish import ATTEMPTS_DIR
from clicksieve.storage.scratch import materialize, save_table, scratch_scope


def purge_run(run: MiningRun, cleared_users: DataFrame, target_path: str) -> MiningRun:
    """Republish a run at ``target_path``, excluding ``cleared_users``. The log is not read.

    Group detection is not rerun, however few members remain, but the matrices are rebuilt and
    classified by their new focusness. The new run is committed with a single rename and contains
    no copy of the log. The source run is left unchanged, for its owner to delete.
    """
    run.require(*STAGES)
    spark = run.spark
    source_folder = run.folder
    target_path = files.qualify_path(run.spark, target_path)
    if files.exists(spark, target_path):
        raise FileExistsError(target_path)

    def exclude_cleared_users(df: DataFrame) -> DataFrame:
        return null_safe_join(df, cleared_users, ["user_id"], "anti")

    def write_pairs(_: RunFolder, output_paths: Paths) -> Counts:
        members = materialize(
            exclude_cleared_users(source_folder.table(datasets.MEMBERS))
        )
        group_sizes = members.groupBy(*GROUP).count()
        pairs = null_safe_join(
            source_folder.table(datasets.PAIR_SCORES), group_sizes, GROUP, "left"
        )
        pairs = pairs.withColumn("n_users", coalesce("count", lit(0))).drop("count")
        stages.save_pairs(pairs, members, output_paths)
        return {}

    def write_queries(new_folder: RunFolder, output_paths: Paths) -> Counts:
        submissions = exclude_cleared_users(source_folder.table(datasets.SUBMISSIONS))
        # User statistics reference every query that the user submitted.
        user_queries = exclude_cleared_users(
            source_folder.table(datasets.USER_VALUES)
        ).filter("feature = 'query_text'")
        referenced_queries = (
            new_folder.table(datasets.MEMBERS)
            .select("query_text")
            .union(user_queries.select("value"))
        )
        entries = parse_dictionary_entries(
            source_folder.lines(datasets.DICTIONARY), escaped=True
        ).rows
        referenced_entries = entries.join(
            referenced_queries.distinct(), "query_text", "semi"
        )
        stages.export_queries(
            save_table(submissions, output_paths[datasets.SUBMISSIONS]),
            referenced_entries,
            output_paths,
        )
        return {}

    def write_statistics(_: RunFolder, output_paths: Paths) -> Counts:
        stages.save_stats(
            UserStats(*map(exclude_cleared_users, source_folder.user_stats())),
            output_paths,
        )
        return {}

    writers = {
        "pairs": write_pairs,
        "user_queries": write_queries,
        "statistics": write_statistics,
    }
    attempts_dir = f"{target_path.rpartition('/')[0]}/{ATTEMPTS_DIR}"
    with scratch_scope(spark), files.ManagedFolder(spark, attempts_dir) as staging:
        cleared_users = materialize(cleared_users.select("user_id").distinct())
        MiningRun(spark, staging.path, run.settings).finish(writers)
        files.move(spark, staging.path, target_path)
    return MiningRun.open(spark, target_path)
