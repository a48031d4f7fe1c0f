"""Find groups of coordinated bots in search logs."""

from __future__ import annotations

import inspect
import json
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from clicksieve.operators.bots import CORRELATED, ScoreMethod
from clicksieve.operators.matrices import FOCUSED
from clicksieve.operators.verdicts import get_latest_user_labels
from clicksieve.plans import analysis, periods, reports
from clicksieve.plans.evaluation import evaluate_run
from clicksieve.plans.mining import STAGES, MiningRun, mine_logs
from clicksieve.plans.purge import purge_run
from clicksieve.plans.takeover import DatasetPaths, IdKeyedRun
from clicksieve.queries.catalog import get_named_queries
from clicksieve.queries.defaults import SETTINGS
from clicksieve.session import build_session
from clicksieve.settings import Settings
from clicksieve.sources.bot_files import read_bot_records
from clicksieve.sources.long_lines import read_lines_chunked
from clicksieve.sources.matrix_files import read_matrices
from clicksieve.storage.publish import publish_table
from clicksieve.storage.scratch import scratch_scope

Command = Callable[[SparkSession, Namespace], None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Its scratch tables are removed when it ends."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        for name, function in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return
    if "defaults" in options:
        try:
            options.settings = _resolve_settings(options)
        except (OSError, TypeError, ValueError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clicksieve").setLevel(logging.INFO)
    spark = build_session(options.master)
    with scratch_scope(spark):
        options.run(spark, options)


def mine(spark: SparkSession, options: Namespace) -> None:
    """Mine raw logs for suspicious groups, their matrices and their users' statistics."""
    folders = options.history, options.current, options.output
    run = mine_logs(spark, *folders, options.settings, options.resume)
    print(json.dumps(run.counts()))


def period(spark: SparkSession, options: Namespace) -> None:
    """Mine the period that a file describes with its settings, inputs and paths."""
    run = periods.mine_period(
        spark, periods.RunConfig.load(spark, options.config), options.resume
    )
    print(json.dumps(run.counts()))


def roll(spark: SparkSession, options: Namespace) -> None:
    """Describe and mine the next period, keep the old run, and write the groups' changes."""
    config = periods.RunConfig.load(spark, options.config)
    config = config.next_period(options.cutoff, options.current, options.until)
    config.save(spark, options.next_config)
    old, new = periods.roll_period(spark, config)
    changes = publish_table(periods.compare_runs(old, new), new.root, "group_changes")
    print(
        json.dumps(
            {"backup": old.root, **dict(changes.groupBy("status").count().collect())}
        )
    )


def stage(spark: SparkSession, options: Namespace) -> None:
    """Run one stage of a mining run again, from the files of the earlier ones."""
    run = MiningRun.open(spark, options.root, options.from_exports)
    print(json.dumps(run.run_stage(options.name)))


def takeover(spark: SparkSession, options: Namespace) -> None:
    """Run stages 2 to 6, or one of them, on id-keyed files that another program wrote."""
    given = {field.name: getattr(options, field.name) for field in fields(DatasetPaths)}
    paths = DatasetPaths.under(
        options.root, **{name: at for name, at in given.items() if at}
    )
    run = IdKeyedRun(
        spark, paths, options.settings, lambda: spark.read.parquet(options.requests)
    )
    if options.stage:
        run.run_stage(options.stage)
    else:
        run.finish()


def purge(spark: SparkSession, options: Namespace) -> None:
    """Publish a finished run anew without the users whose latest verdict is 'human'."""
    cleared = get_latest_user_labels(spark.read.parquet(options.reviews)).filter(
        "NOT is_bot"
    )
    purged = purge_run(MiningRun.open(spark, options.root), cleared, options.output)
    print(json.dumps(purged.counts()))


def evaluate(spark: SparkSession, options: Namespace) -> None:
    """Analyse a finished mining run and write both evidence reports into its folder."""
    flagged = evaluate_run(MiningRun.open(spark, options.root))
    print(json.dumps({"n_flagged_groups": flagged.count()}))


def analyse(spark: SparkSession, options: Namespace) -> None:
    """Find the correlated groups and their bots in any matrix files."""
    lines, long = read_lines_chunked(spark, options.matrices)
    found, _ = analysis.find_bots_in_lines(
        lines, options.output, options.settings, options.score, long
    )
    if options.save_components:
        analysis.save_components(found, options.output)


def report(spark: SparkSession, options: Namespace) -> None:
    """Write one evidence report from any matrix or bot files, dictionary and user statistics."""
    paths = options.dictionary, options.user_stats
    lookups = reports.Lookups.in_files(
        spark, *paths, escaped=not options.verbatim_dictionary
    )
    if options.rule == FOCUSED:
        cells = read_matrices(spark, options.groups)
        rows = reports.focused_report(
            reports.find_focused(cells, options.settings), lookups
        )
    else:
        rows = reports.correlated_report(
            read_bot_records(spark, options.groups), lookups
        )
    reports.publish_report(rows, options.output, options.rule)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of tables, and write its rows to OUTPUT/result."""
    function = get_named_queries()[options.name]
    offered = {"settings": options.settings, "output": options.output}
    accepted = offered.keys() & inspect.signature(function).parameters.keys()
    rows = function(spark, options.data, **{name: offered[name] for name in accepted})
    publish_table(rows, options.output, "result").show()


def _resolve_settings(options: Namespace) -> Settings:
    """Flags override the configuration file, which overrides the command's defaults."""
    values = dict(options.defaults)
    if options.config:
        with open(options.config, "rb") as config:
            values |= tomllib.load(config)
    flags = {name: getattr(options, name) for name in get_type_hints(Settings)}
    values |= {name: value for name, value in flags.items() if value is not None}
    if "cutoff" not in values:
        raise ValueError("give the cutoff, with --cutoff or in the configuration file")
    return Settings(**values)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clicksieve", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as 'local[8]'")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(
        run: Command, paths: dict[str, str], defaults: dict | None = None
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for flag, meaning in paths.items():
            command.add_argument(flag, required=True, help=meaning)
        if defaults is not None:
            command.set_defaults(defaults=defaults)
            settings = command.add_argument_group(
                "settings", "See clicksieve.Settings."
            )
            settings.add_argument("--config", help="TOML file with any of the settings")
            for name, kind in get_type_hints(Settings).items():
                settings.add_argument(f"--{name.replace('_', '-')}", type=kind)
        return command

    output = {"--output": "folder to write to"}
    root = {"--root": "output folder of the mining run"}
    # Stored matrices hold no times, so any cutoff will do for them.
    timeless = {"cutoff": 0}

    logs = {
        "--history": "folder of earlier logs",
        "--current": "folder of current logs",
    }
    command = add(mine, logs | output, defaults={})
    command.add_argument(
        "--resume", action="store_true", help="continue a run that stopped"
    )

    config = {"--config": "TOML file with the settings, [inputs] and [paths] of a run"}
    command = add(period, config)
    command.add_argument(
        "--resume", action="store_true", help="continue a run that stopped"
    )

    command = add(
        roll, config | {"--next-config": "new file that describes the next period"}
    )
    command.add_argument(
        "--cutoff", type=float, required=True, help="start of the next period"
    )
    command.add_argument(
        "--current", nargs="+", default=(), help="its folders of raw logs"
    )
    command.add_argument("--until", type=float, help="its end, if the input is a table")

    command = add(stage, root)
    command.add_argument("name", choices=STAGES)
    command.add_argument(
        "--from-exports", action="store_true", help="read line files, not tables"
    )

    add(evaluate, root)
    add(purge, root | {"--reviews": "Parquet table of manual verdicts"} | output)

    command = add(
        takeover, root | {"--requests": "Parquet table of the search log"}, defaults={}
    )
    command.add_argument(
        "--stage", choices=list(STAGES)[1:], help="run only this stage"
    )
    for field in fields(DatasetPaths):
        command.add_argument(
            f"--{field.name.replace('_', '-')}", help=f"default ROOT/{field.name}"
        )

    command = add(analyse, {"--matrices": "matrix files"} | output, timeless)
    command.add_argument("--score", choices=get_args(ScoreMethod), default="distance")
    command.add_argument(
        "--save-components", action="store_true", help="keep the decompositions"
    )

    stored = {
        "--groups": "matrix files (focused) or the bot_groups of an analysis (correlated)",
        "--dictionary": "dictionary files",
        "--user-stats": "user statistics files",
    }
    command = add(report, stored | output, timeless)
    command.add_argument("rule", choices=(FOCUSED, CORRELATED))
    command.add_argument(
        "--verbatim-dictionary", action="store_true", help="texts are unescaped"
    )

    command = add(
        query, {"--data": "folder of Parquet tables"} | output, asdict(SETTINGS)
    )
    command.add_argument("name", choices=get_named_queries(), metavar="name")
    return parser
