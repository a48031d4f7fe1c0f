"""Tests for resuming another program's runs. All input, including malformed lines, is synthetic."""

import json
from clicksieve.plans.takeover import DatasetPaths, IdKeyedRun
from clicksieve.sources.matrix_files import read_cells_with_kind
from tests.builders import SMALL_SETTINGS, log
from tests.compare import tuples

MIN_INT64 = -(2**63)


def test_matrices_stage_runs_standalone_from_external_profiles(spark, tmp_path):
    profile = {
        "uid": 1,
        "target_queries": [2],
        "target_urls": [0],
        "queries": [3],
        "submits": [4],
    }
    overrides = [
        {"submits": [9]},
        {},
        {"submits": [1, 1]},
        {"queries": [None]},
        {"uid": None},
    ]
    lines = [json.dumps(profile | override) for override in overrides]
    (tmp_path / "profiles").write_text("\n".join([*lines, "{"]))
    paths = DatasetPaths.under(str(tmp_path))
    IdKeyedRun(spark, paths, SMALL_SETTINGS, lambda: log(spark, [])).run_stage(
        "matrices"
    )
    cells_df = read_cells_with_kind(spark, paths.focused_groups, paths.rest_groups)
    assert tuples(cells_df) == [(2, 0, 1, 3, 4, "focused")]
