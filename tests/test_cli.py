from pathlib import Path

import pytest

from clicksieve import cli
from clicksieve.queries.catalog import get_named_queries


def test_list_prints_every_named_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_named_queries())


def test_every_named_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in get_named_queries() if f"| `{name}` |" not in docs_text
    ] == []


def test_named_query_applies_settings_and_writes_result(spark, data_dir, tmp_path):
    path_args = ["--data", data_dir, "--output", str(tmp_path)]
    cli.main(["query", "click_histogram", *path_args, "--cutoff=-1e12"])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert not result_df.isEmpty() and result_df.filter("hist_clicks > 0").isEmpty()


@pytest.mark.parametrize(
    ("flags", "complaint"),
    [([], "give the cutoff"), (["--cutoff=1", "--smoothing=2"], "smoothing must be")],
)
def test_invalid_settings_exit_with_usage_error(capsys, flags, complaint):
    with pytest.raises(SystemExit):
        cli.main(["mine", "--history=a", "--current=b", "--output=c", *flags])
    assert complaint in capsys.readouterr().err
