"""Tests for config-driven runs over successive periods, using synthetic and stored logs."""

import json
from dataclasses import replace

import pytest
from clicksieve.plans.periods import RunInputs, RunConfig, mine_period, roll_period
from tests.builders import SMALL_SETTINGS, write_log_folders


def test_config_round_trips_through_file(spark, tmp_path):
    inputs = RunInputs(table='logs/"é\\\U0001f600', until=0.5)
    config = RunConfig(
        replace(SMALL_SETTINGS, smoothing=1e-9), inputs, "run", {"cells": "other/place"}
    )
    config.save(spark, str(tmp_path / "run.toml"))
    assert RunConfig.load(spark, str(tmp_path / "run.toml")) == config


def test_invalid_configs_are_rejected_before_writing_output(spark, tmp_path):
    history_dir, current_dir = write_log_folders(tmp_path, [])
    (tmp_path / "foreign").mkdir()
    (tmp_path / "foreign/file").touch()
    config = RunConfig(
        SMALL_SETTINGS, RunInputs(history_dir, current_dir), str(tmp_path / "run")
    )
    for path_overrides, expected_error in [
        ({"cels": "x"}, "no datasets"),
        ({"cells": f"{current_dir}/cells"}, "separate folders"),
        (
            {"cells": f"{tmp_path}/same", "pairs": f"{tmp_path}/same"},
            "separate folders",
        ),
        ({"cells": f"{tmp_path}/foreign"}, "neither empty"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            mine_period(spark, replace(config, elsewhere=path_overrides))
    with pytest.raises(ValueError, match="must be after"):
        config.next_period(SMALL_SETTINGS.cutoff, [current_dir])
    with pytest.raises(ValueError, match="either"):
        config.next_period(2000)
    assert not (tmp_path / "run").exists()
