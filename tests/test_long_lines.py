"""Chunked reads must match whole-line reads. All inputs are synthetic and many are malformed."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from clicksieve.settings import MAX_TASK_ROWS
from clicksieve.sources import matrix_files, stats_files
from clicksieve.sources.lines import read_lines
from clicksieve.sources.long_lines import parse_records, read_lines_chunked
from tests.compare import tuples

MAX_ITEMS = 16


@pytest.fixture
def write(configure, tmp_path):
    """Return a file writer, with pages capped at 16 items and lines spanning several splits."""
    configure(MAX_TASK_ROWS, MAX_ITEMS)
    configure("spark.sql.files.openCostInBytes", 1024)
    folder = tmp_path / "odd name 100%"
    folder.mkdir()

    def write_files(**contents: str) -> str:
        for name, text in contents.items():
            (folder / name).write_bytes(text.encode())
        return str(folder)

    return write_files


def matrix(query, n_cells=200, n_labels=70):
    rng = random.Random(query + n_cells)
    labels = {
        name: rng.sample(range(-(2**62), 2**61), n_labels)
        for name in ("uids", "qhashes")
    }
    indices = {
        name: rng.choices(range(n_labels), k=n_cells) for name in ("rows", "cols")
    }
    return {
        "query": query,
        "url": 0,
        **labels,
        **indices,
        "data": rng.choices([1, 9], k=n_cells),
    }


def get_expected_cells(*matrices):
    cells = Counter()
    for m in matrices:
        for row, col, submits in zip(m["rows"], m["cols"], m["data"], strict=True):
            cells[m["query"], m["url"], m["uids"][col], m["qhashes"][row]] += submits
    return sorted((*cell, submits) for cell, submits in cells.items())


def to_json_with_item(record, name, raw_item):
    """Serialize the record to JSON, replacing the middle item of list ``name`` with ``raw_item``."""
    items = list(record[name])
    items[len(items) // 2] = "@"
    return json.dumps(record | {name: items}).replace('"@"', raw_item)


def test_line_spanning_multiple_splits_is_parsed_into_bounded_pages(spark, write):
    items = list(range(-5000, 5000))
    path = write(a=json.dumps({"a": items, "b": [None, *items[:40]]}))
    assert spark.read.text(path).rdd.getNumPartitions() > 1
    lines_df, chunks = read_lines_chunked(spark, path)
    schema = "a: array<bigint>, b: array<bigint>"
    records_df, pages_df = parse_records(
        lines_df, chunks, F.col("raw_line"), schema, ["a", "b"]
    )
    assert tuples(records_df, "sizes.a", "sizes.b", size("record.a") < 2000) == [
        (10_000, 41, True)
    ]
    assert tuples(pages_df, "first", "a", "b") == [
        (
            offset,
            items[offset : offset + MAX_ITEMS],
            [None, *items[:40]][offset : offset + MAX_ITEMS],
        )
        for offset in range(0, len(items), MAX_ITEMS)
    ]


def test_chunks_spanning_multiple_pages_preserve_item_positions(
    spark, write, configure
):
    configure(MAX_TASK_ROWS, 700)
    large_matrix = matrix(1, n_cells=6000, n_labels=2000)
    assert tuples(
        matrix_files.read_matrices(spark, write(a=json.dumps(large_matrix)))
    ) == get_expected_cells(large_matrix)


def test_files_with_short_lines_are_not_chunked(spark, write):
    path = write(a="1,2,3\n" * 100, empty="")
    lines_df, chunks = read_lines_chunked(spark, path)
    assert chunks is None and tuples(lines_df, "raw_line") == [("1,2,3",)] * 100


def test_keeps_last_valid_matrix_regardless_of_line_length(spark, write):
    numbers = ",".join(map(str, range(100)))
    lookalike_fields = {
        "note": f'"data":[{numbers}]',
        "other": {"rows": list(range(100))},
    }
    expected = [
        matrix(1, 1, 1),
        matrix(2),
        matrix(3) | lookalike_fields,
        matrix(4, 2, 2),
        matrix(5, 300),
    ]
    invalid_items = [
        "null",
        "1.5",
        '"1"',
        "[1,2]",
        "01",
        "1 2",
        "",
        "-",
        str(2**63),
        "-1",
        "1,1",
    ]
    invalid_lines = [
        to_json_with_item(matrix(2), "data", item) for item in [*invalid_items, "0"]
    ]
    invalid_lines += [
        to_json_with_item(matrix(2), "cols", "70"),
        to_json_with_item(matrix(2), "uids", "null"),
    ]
    invalid_lines += [
        json.dumps(matrix(2))[:-300],
        f"{json.dumps(matrix(2))},{numbers}",
        numbers,
        "",
    ]
    leading_matrices = [matrix(1), matrix(2, 1, 1), *expected[:3], matrix(4)]
    path = write(
        a="\r\n".join([*map(json.dumps, leading_matrices), *invalid_lines]) + "\n",
        b=f"{json.dumps(expected[3])}\n{json.dumps(matrix(5, 1, 1))}\n",
        c=json.dumps(expected[4], separators=",:"),
    )
    cells_df, rejected_df = matrix_files.parse_matrix_lines(
        *read_lines_chunked(spark, path), store=True
    )
    assert tuples(cells_df) == get_expected_cells(*expected)
    assert tuples(rejected_df, "line_id.row") == [
        (len(leading_matrices) + n,) for n in range(len(invalid_lines))
    ]
    assert tuples(
        matrix_files.parse_matrix_lines(read_lines(spark, path)).rows
    ) == get_expected_cells(*expected)


def test_chunked_stats_match_unchunked_for_user_with_many_ips(spark, write):
    large_stats = {
        "js": 0.5,
        "ip": [*range(90), None, *range(90)],
        "ua": [3],
        "queries": list(range(90)),
    }
    records = [
        (1, large_stats),
        (2, large_stats),
        (2, {"ip": [5]}),
        (3, large_stats | {"ip": [*range(90), "7"]}),
    ]
    path = write(
        a="".join(
            f"{user}\t{json.dumps(r)}\n" for user, r in [*records, (9, large_stats)]
        )
    )
    lines_df, chunks = read_lines_chunked(spark, path)
    users_df = spark.range(5).toDF("user_id")
    actual = stats_files.lookup_user_stats(lines_df, users_df, chunks)
    expected = stats_files.lookup_user_stats(read_lines(spark, path), users_df)
    assert list(map(tuples, actual)) == list(map(tuples, expected))
    assert actual.values.filter("user_id = 1").count() == 91
