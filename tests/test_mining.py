"""End-to-end tests of the mining pipeline on a log small enough to verify by hand."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from clicksieve import cli
from tests.builders import make_small_campaign, users, write_log_folders
from tests.compare import read_output_lines

TEXT_DATASETS = {
    "pairs": 4,
    "memberships": 16,
    "user_groups": 8,
    "user_queries": 8,
    "dictionary": 6,
    "profiles": 8,
    "focused_groups": 1,
    "rest_groups": 3,
    "user_stats": 8,
}


@pytest.fixture(scope="module")
def logs(tmp_path_factory) -> tuple[str, str]:
    return write_log_folders(tmp_path_factory.mktemp("logs"), make_small_campaign())


@pytest.fixture(scope="module")
def finished(spark, logs, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("finished")
    (folder / "settings.toml").write_text("cutoff = 1000\nmin_users = 50\n")
    path_args = [
        "--history",
        logs[0],
        "--current",
        logs[1],
        "--output",
        str(folder / "run"),
    ]
    cli.main(
        [
            "mine",
            *path_args,
            "--config",
            str(folder / "settings.toml"),
            "--min-users",
            "2",
        ]
    )
    return folder / "run"


@pytest.fixture
def root(finished, tmp_path) -> Path:
    """Return a copy of the completed run's output that a test can safely modify."""
    return shutil.copytree(finished, tmp_path / "run")


def read_text_datasets(run_dir: Path) -> dict[str, list[str]]:
    return {name: sorted(read_output_lines(run_dir / name)) for name in TEXT_DATASETS}


def test_output_file_formats(finished):
    datasets = read_text_datasets(finished)
    assert json.loads(datasets["pairs"][-1]) == {
        "query": "promo",
        "url": "p",
        "kld": 1.792,
        "usrs": 3,
        "relchange": 0.0,
        "abschange": 6,
        "curclicks": 6,
        "users": ["f1", "f2", "f3"],
    }
    assert datasets["memberships"][0] == 'f1\t{"query":"promo","url":"p"}'
    assert (
        datasets["user_groups"][3] == 'm\t{"target_queries":["a"],"target_urls":["x"]}'
    )
    assert (
        datasets["user_queries"][3] == 'm\t{"queries":["a","y","z"],"submits":[1,1,1]}'
    )


def test_evaluate_builds_reports_from_run_output(root, capsys):
    cli.main(["evaluate", "--root", str(root)])
    assert json.loads(capsys.readouterr().out) == {"n_flagged_groups": 4}
    assert read_output_lines(root / "focused_report")[2:] == [
        "query promo",
        "users 3",
        "group_queries 1",
        "focusness 1.0",
        f"most shared ip {200 / 3} % of users",
        "most shared ua 100.0 % of users",
        f"js feature avg {100 * (2.5 / 3)} %",
        f"rss feature avg {100 * (0.5 / 3)} %",
        f"limit feature avg {100 * (1 / 3)} %",
        "-" * 40,
    ]
    correlated_report = read_output_lines(root / "correlated_report")
    assert correlated_report.count("users 4") == correlated_report.count("-" * 40) == 3
    records = [json.loads(line) for line in read_output_lines(root / "bot_groups")]
    assert max(sorted(record["clicks"], reverse=True) for record in records) == [
        5,
        4,
        4,
        1,
        1,
    ]


def test_analyse_and_report_accept_explicit_input_paths(spark, finished, tmp_path):
    output_args = ["--output", str(tmp_path)]
    matrix_args = ["--matrices", str(finished / "rest_groups")]
    cli.main(
        [
            "analyse",
            *matrix_args,
            *output_args,
            "--min-variance",
            "0.9",
            "--save-components",
        ]
    )
    assert len(read_output_lines(tmp_path / "group_variances")) == 3
    assert spark.read.parquet(str(tmp_path / "component_cells")).count() == 2 * 12

    inputs = {
        "--groups": tmp_path / "bot_groups",
        "--dictionary": finished / "dictionary",
        "--user-stats": finished / "user_stats",
    }
    input_args = [f"{flag}={path}" for flag, path in inputs.items()]
    cli.main(["report", "correlated", *input_args, *output_args])
    assert {"query b", "query c"} < set(
        read_output_lines(tmp_path / "correlated_report")
    )
