"""Mine successive periods from a configuration file, and compare their runs."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from clicksieve.functions.requests import CURRENT, HISTORY, is_current
from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.joins import flag_users, null_safe_join, union_by_name
from clicksieve.plans.datasets import CELLS, GROUP_SUMMARY, Paths
from clicksieve.plans.mining import STAGES, MiningRun, clear_the_way, mine_logs
from clicksieve.settings import Settings
from clicksieve.sources.tables import REQUEST_SCHEMA
from clicksieve.storage import files


@dataclass(frozen=True)
class RunInputs:
    """Inputs of a mining run: either raw log folders for both periods, or one typed table.

    Attributes:
        history: Log folders for the history period.
        current: Log folders for the current period.
        table: Path to a Parquet table of requests, split into periods by the cutoff alone.
        until: Exclusive upper bound on the table's request times, in epoch seconds. Requests at or
            after it are left for a later run.
    """

    history: Sequence[str] = ()
    current: Sequence[str] = ()
    table: str | None = None
    until: float | None = None

    def __post_init__(self) -> None:
        for period in (HISTORY, CURRENT):
            folders = getattr(self, period)
            folders = (folders,) if isinstance(folders, str) else tuple(folders)
            object.__setattr__(self, period, folders)
        is_table = self.table and not (self.history or self.current)
        is_raw = self.history and self.current and not self.table and self.until is None
        if not (is_table or is_raw):
            raise ValueError(
                "the inputs are either history and current folders, or a table"
            )

    @property
    def paths(self) -> list[str]:
        """All input paths."""
        return [self.table] if self.table else [*self.history, *self.current]


@dataclass(frozen=True)
class RunConfig:
    """Configuration of a mining run.

    The TOML file has top-level settings, an ``[inputs]`` table, and a ``[paths]`` table with the
    ``root`` and path overrides for any datasets stored outside it.
    """

    settings: Settings
    inputs: RunInputs
    root: str
    elsewhere: Paths = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RunConfig:
        """Load the configuration from a TOML file on any file system. Unknown keys are an error."""
        raw_config = tomllib.loads(files.read_text_file(spark, path))
        inputs = RunInputs(**raw_config.pop("inputs", {}))
        paths = raw_config.pop("paths", {})
        if "root" not in paths:
            raise ValueError(f"{path} names no root under [paths]")
        return cls(Settings(**raw_config), inputs, paths.pop("root"), paths)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the configuration to a new TOML file."""

        def to_toml(values: dict) -> str:
            entries = (
                (key, value) for key, value in values.items() if value not in (None, ())
            )
            return "".join(
                f"{key} = {json.dumps(value, ensure_ascii=False)}\n"
                for key, value in entries
            )

        paths = to_toml({"root": self.root, **self.elsewhere})
        settings = to_toml(asdict(self.settings))
        inputs = to_toml(asdict(self.inputs))
        files.write_text_file(
            spark, path, f"{settings}\n[inputs]\n{inputs}\n[paths]\n{paths}"
        )

    def next_period(
        self, cutoff: float, current: Sequence[str] = (), until: float | None = None
    ) -> RunConfig:
        """Return a copy with a later ``cutoff``, moving the current period into the history."""
        if cutoff <= self.settings.cutoff:
            raise ValueError(
                f"the next cutoff must be after {self.settings.cutoff}, got {cutoff}"
            )
        history = [*self.inputs.history, *self.inputs.current]
        inputs = RunInputs(history, current, self.inputs.table, until)
        return replace(
            self, settings=replace(self.settings, cutoff=cutoff), inputs=inputs
        )


def mine_period(
    spark: SparkSession, config: RunConfig, resume: bool = False
) -> MiningRun:
    """Run all six stages as configured. An existing run is backed up, or resumed if ``resume``."""
    inputs, settings = config.inputs, config.settings
    if not inputs.table:
        folders = list(inputs.history), list(inputs.current)
        return mine_logs(
            spark, *folders, config.root, settings, resume, config.elsewhere
        )

    def read_log() -> DataFrame:
        requests = spark.read.schema(REQUEST_SCHEMA).parquet(inputs.table)
        if inputs.until is not None:
            requests = requests.filter(
                (col("req_time") < inputs.until) | isnull("req_time")
            )
        folder = when(is_current(settings.cutoff), CURRENT).otherwise(HISTORY)
        return requests.withColumn("folder", folder)

    run = MiningRun(spark, config.root, settings, read_log, elsewhere=config.elsewhere)
    clear_the_way(run, inputs.paths, resume)
    run.finish()
    return run


def roll_period(spark: SparkSession, config: RunConfig) -> tuple[MiningRun, MiningRun]:
    """Replace a completed run with one for a later period. Return the backup and the new run."""
    previous_run = MiningRun.open(spark, config.root)
    previous_run.require(*STAGES)
    if previous_run.settings.cutoff >= config.settings.cutoff:
        raise ValueError(
            f"the run in {config.root} is not older than the configured one"
        )
    next_run = MiningRun(
        spark, config.root, config.settings, elsewhere=config.elsewhere
    )
    backup_path = clear_the_way(next_run, config.inputs.paths)
    return MiningRun.open(spark, backup_path), mine_period(spark, config)


def compare_runs(old_run: MiningRun, new_run: MiningRun) -> DataFrame:
    """Compare the groups that have a matrix in either run, using only the runs' stored tables.

    A group's ``status`` is 'ended', 'new' or 'continuing'. ``n_stayed`` counts users in both its
    old and new matrices. ``n_moved`` counts the remaining users in its new matrix who were in
    another group's matrix in the old run.
    """
    old_members, new_members = (
        run.folder.table(CELLS).select(*MEMBERSHIP_KEYS).distinct()
        for run in (old_run, new_run)
    )
    combined = union_by_name(
        old_members.withColumn("in_old", lit(True)),
        flag_users(new_members, old_members, "known"),
    )
    memberships = combined.groupBy(*MEMBERSHIP_KEYS).agg(
        *(F.max(flag).alias(flag) for flag in ("in_old", "known"))
    )
    groups = memberships.groupBy(*GROUP).agg(
        count("in_old").alias("old_users"),
        count("known").alias("new_users"),
        count_if(col("known") & col("in_old")).alias("n_stayed"),
        count_if(col("known") & isnull("in_old")).alias("n_moved"),
    )
    count_cols = groups.drop(*GROUP).columns
    for kind_col, run in (("old_kind", old_run), ("new_kind", new_run)):
        kinds = run.folder.table(GROUP_SUMMARY).select(
            *GROUP, col("kind").alias(kind_col)
        )
        groups = null_safe_join(groups, kinds, GROUP, "left")
    status = when(isnull("new_kind"), "ended").when(isnull("old_kind"), "new")
    status = status.otherwise("continuing").alias("status")
    return groups.select(*GROUP, status, "old_kind", "new_kind", *count_cols)
