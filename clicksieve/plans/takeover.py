"""Resume a run started by another program, using stage files that contain only 64-bit ids."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clicksieve.functions.hashing import text_id
from clicksieve.functions.requests import in_current_folder
from clicksieve.operators import GROUP, matrices, users
from clicksieve.operators.dictionary import build_query_dictionary
from clicksieve.operators.joins import semi_join
from clicksieve.operators.requests import extract_request_flags, filter_valid_requests
from clicksieve.session import run_concurrently
from clicksieve.settings import Settings
from clicksieve.sources import (
    dictionary_files,
    id_files,
    matrix_files,
    stage_files,
    stats_files,
)
from clicksieve.sources.lines import read_lines, write_records
from clicksieve.sources.long_lines import read_lines_chunked
from clicksieve.sources.stage_files import unpack
from clicksieve.storage.publish import publishing_at
from clicksieve.storage.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)


@dataclass(frozen=True)
class DatasetPaths:
    """Path of each dataset. ``rejects`` stores the malformed input lines from every stage."""

    memberships: str
    user_groups: str
    user_queries: str
    dictionary: str
    profiles: str
    focused_groups: str
    rest_groups: str
    user_stats: str
    rejects: str

    @classmethod
    def under(cls, root: str, **elsewhere: str) -> DatasetPaths:
        """Build paths that default to ``root/<dataset>``, with overrides from ``elsewhere``."""
        return cls(
            **{field.name: f"{root}/{field.name}" for field in fields(cls)} | elsewhere
        )


@dataclass(frozen=True)
class IdKeyedRun:
    """Runs stages 2 to 6 on id-keyed files. Each can run standalone on inputs from any producer.

    Stored ids are never re-encoded; text values from ``log`` are encoded to join against them.
    """

    spark: SparkSession
    paths: DatasetPaths
    settings: Settings
    log: Callable[[], DataFrame]

    def finish(self) -> None:
        """Run all five stages, starting from the memberships.

        The log is encoded and filtered once. Stages pass long-format DataFrames downstream instead
        of reading back the lists they export, so there is no size limit per user or group.
        """
        with scratch_scope(self.spark):
            members = materialize(self._read("user_groups", "memberships"))
            requests = self._requests_of(members)
            user_queries, *_ = run_concurrently(
                self.spark,
                lambda: self._count_queries(requests),
                lambda: self._summarise_users(requests),
                lambda: self._group_users(members),
            )
            run_concurrently(
                self.spark,
                lambda: self._join_profiles(members, user_queries),
                lambda: self._build_matrices(members, user_queries),
            )

    def run_stage(self, name: str) -> None:
        """Run one stage from files and overwrite its output. Stage names match a mining run's."""
        read = partial(self._read, name)
        with scratch_scope(self.spark):
            match name:
                case "user_groups":
                    self._group_users(read("memberships"))
                case "user_queries":
                    self._count_queries(self._requests_of(read("user_groups")))
                case "profiles":
                    groups = read("user_groups")
                    queries = read("user_queries")
                    self._join_profiles(
                        unpack(groups, "targets"), unpack(queries, "queries")
                    )
                case "matrices":
                    profiles = materialize(read("profiles"))
                    self._build_matrices(
                        unpack(profiles, "targets"), unpack(profiles, "queries")
                    )
                case "statistics":
                    self._summarise_users(self._requests_of(read("user_groups")))
                case _:
                    raise ValueError(f"there is no stage {name!r} after the first")

    def _group_users(self, members: DataFrame) -> None:
        self._publish(self.paths.user_groups, stage_files.write_user_groups, members)

    def _count_queries(self, requests: DataFrame) -> DataFrame:
        counts = materialize(
            matrices.count_user_queries(requests, self.settings.cutoff)
        )
        id_columns = {name: text_id(name) for name in ("user_id", "query_text")}
        user_queries = materialize(counts.withColumns(id_columns))
        dictionary = build_query_dictionary(counts)
        self._publish(
            self.paths.dictionary, dictionary_files.write_dictionary, dictionary
        )
        self._publish(
            self.paths.user_queries, stage_files.write_user_queries, user_queries
        )
        return user_queries

    def _join_profiles(self, members: DataFrame, user_queries: DataFrame) -> None:
        self._publish(
            self.paths.profiles, stage_files.write_profiles, members, user_queries
        )

    def _build_matrices(self, members: DataFrame, user_queries: DataFrame) -> None:
        cells, n_cells = materialize_with_metric(
            matrices.build_group_cells(members, user_queries), count("*")
        )
        groups = matrices.summarise_groups(cells)
        groups = groups.withColumn("kind", matrices.group_kind_expr(self.settings))
        indexed = materialize(matrices.index_cells(cells, GROUP, n_cells))
        output_paths = {
            "focused": self.paths.focused_groups,
            "rest": self.paths.rest_groups,
        }
        with publishing_at(self.spark, output_paths) as staging_paths:
            matrix_files.write_matrices(indexed, groups, **staging_paths)

    def _summarise_users(self, requests: DataFrame) -> None:
        rates, values = users.user_stats(requests)
        stats = users.UserStats(rates, materialize(values))
        self._publish(self.paths.user_stats, stats_files.write_user_stats, stats)

    def _requests_of(self, suspects: DataFrame) -> DataFrame:
        current_requests = filter_valid_requests(self.log()).filter(in_current_folder())
        request_flags = extract_request_flags(
            current_requests, self.settings.default_limit
        )
        encoded = request_flags.withColumn("uid", text_id("user_id"))
        suspect_ids = suspects.select(col("user_id").alias("uid"))
        return materialize(semi_join(encoded, suspect_ids).drop("uid"))

    def _read(self, stage: str, dataset: str) -> DataFrame:
        """Return a dataset's valid records, writing other lines to ``rejects/<stage>/<dataset>``."""
        path = getattr(self.paths, dataset)
        parsers = {
            "user_groups": partial(id_files.parse_user_lists, name="targets"),
            "user_queries": partial(id_files.parse_user_lists, name="queries"),
            "profiles": id_files.parse_profiles,
        }
        if dataset == "memberships":
            records, rejects = id_files.parse_memberships(read_lines(self.spark, path))
        else:
            records, rejects = parsers[dataset](*read_lines_chunked(self.spark, path))
        self._publish(f"{self.paths.rejects}/{stage}/{dataset}", write_records, rejects)
        return records

    def _publish(
        self, path: str, writer: Callable[..., None], *writer_args: object
    ) -> None:
        with publishing_at(self.spark, {"dataset": path}) as staging_paths:
            writer(*writer_args, staging_paths["dataset"])
