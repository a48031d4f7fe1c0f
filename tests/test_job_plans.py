"""Check what jobs scan, parse and materialize by inspecting all of their physical plans."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from clicksieve.sources import dictionary_files
from tests.builders import log, make_numbered_lines


@pytest.fixture
def plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every DataFrame that is written or collected."""
    configure("spark.sql.maxMetadataStringLength", 2000)
    captured_plans = []
    original_init = DataFrameWriter.__init__
    original_collect = DataFrame.collect

    def capture_plan(df: DataFrame) -> DataFrame:
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: original_init(writer, capture_plan(df)),
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: original_collect(capture_plan(df))
    )
    return captured_plans


def find_file_scans(plans: list[str], path: object) -> list[str]:
    return re.findall(rf"FileScan .*{re.escape(str(path))}\].*", "\n".join(plans))


def test_dictionary_lines_are_filtered_before_any_shuffle(
    spark, tmp_path, plans, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    make_numbered_lines(spark, ["1\tone", "2\ttwo"]).write.parquet(
        str(tmp_path / "lines")
    )
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    assert dictionary_files.lookup_query_texts(
        lines_df, spark.range(2), False
    ).collect() == [(1, "one")]
    lines_above_scan = plans[-1].partition("FileScan")[0].splitlines()
    depths = [re.search(r"\w|$", line).start() for line in lines_above_scan]
    ancestors = [
        line
        for n, line in enumerate(lines_above_scan[:-1])
        if depths[n] < min(depths[n + 1 :])
    ]
    assert re.search(
        "Filter .*key_words", "\n".join(ancestors).rpartition("Exchange")[2]
    )
