"""Tests for readers and writers. Input lines are synthetic, and many are deliberately malformed."""

import json
from clicksieve.operators import matrices
from clicksieve.operators.dictionary import build_query_dictionary
from clicksieve.operators.requests import extract_request_flags
from clicksieve.sources import dictionary_files, log_files, matrix_files, stats_files
from clicksieve.sources.lines import read_lines
from tests.builders import (
    EDGE_CASE_TEXTS,
    SMALL_SETTINGS,
    cells,
    make_df,
    log,
    make_numbered_lines,
)
from tests.compare import assert_same_rows, tuples

REQUEST = {"time": 1.5, "query": "q", "user": {"id": "u"}, "result": []}
MATRIX = {
    "query": 1,
    "url": 0,
    "uids": [7],
    "qhashes": [8],
    "rows": [0],
    "cols": [0],
    "data": [2],
}
TRAILING_JSON_FRAGMENTS = [',"x":1', ",{}", '],"x":[1', "]}", ","]


def to_json_with_overrides(record: dict, **overrides) -> str:
    return json.dumps(record | overrides)


def test_log_line_status_reports_first_failed_check(spark):
    valid = json.dumps(REQUEST)
    lines_by_status = {
        "unparsable": [
            None,
            "",
            " ",
            "null",
            "5",
            f"[{valid}]",
            valid.replace('"', "'"),
        ]
        + [
            valid[:-1],
            valid[:-1] + ",}",
            to_json_with_overrides(REQUEST, time=float("nan")),
            valid + valid,
        ]
        + [valid.replace('"q"', '"raw\ttab"'), valid.replace("[]", "[1 2]")],
        "bad_time": ["{}", '{"user": 5}']
        + [
            to_json_with_overrides(REQUEST, time=time)
            for time in (None, "soon", "NaN", "1e999", "1d", True)
        ],
        "no_query": [to_json_with_overrides(REQUEST, query=None, user=None)],
        "no_user": [
            to_json_with_overrides(REQUEST, user=user)
            for user in (None, "u", "", [{"id": 1}], {})
        ],
        "bad_results": [
            to_json_with_overrides(REQUEST, result=r)
            for r in (None, "", {}, 3, [{"clicks": []}])
        ],
        "valid": [
            f"\t{valid} ",
            to_json_with_overrides(REQUEST, query="", result=[None, {}], damaged=[1]),
        ],
    }
    cases = [
        (status, line) for status, lines in lines_by_status.items() for line in lines
    ]
    parsed_df = log_files.parse_log_lines(
        make_numbered_lines(spark, (line for _, line in cases))
    )
    assert tuples(parsed_df, "line_id", "status", "raw_line") == [
        (line_id, status, None if status == "valid" else line)
        for line_id, (status, line) in enumerate(cases)
    ]


def test_rejects_truncated_lines(spark):
    line = to_json_with_overrides(
        REQUEST, result=[{"url": "x", "clicks": [{"t": 1}]}], user={"id": 1}, ua="a}"
    )
    truncated_df = make_numbered_lines(
        spark, (line[:length] for length in range(len(line)))
    )
    assert set(tuples(log_files.parse_log_lines(truncated_df), "status")) == {
        ("unparsable",)
    }


def test_unparsable_status_matches_strict_json_parser(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    line = to_json_with_overrides(
        REQUEST, result=[{"url": "x", "clicks": [{"t": 1}, 2]}], extra={"a": [None]}
    )
    mutated_lines = [
        line[:pos] + char + line[pos + n_replaced :]
        for pos in range(len(line))
        for char in ["", *"\"'\t\\{}[],:0"]
        for n_replaced in (0, 1)
    ]
    parsed_df = log_files.parse_log_lines(make_numbered_lines(spark, mutated_lines))
    rejected = {
        line
        for (line,) in tuples(parsed_df.filter("status = 'unparsable'"), "raw_line")
    }
    assert rejected == {line for line in mutated_lines if not is_json_object(line)}


def test_coerces_quoted_and_unquoted_log_fields(spark):
    lines = [
        to_json_with_overrides(
            REQUEST,
            time="12",
            query=7,
            user={"id": 7, "created": "5"},
            limit=10.0,
            rss=False,
        ),
        to_json_with_overrides(
            REQUEST,
            query="é",
            user={"id": "7", "created": 5.5},
            limit=10,
            js_events="3",
        ),
    ]
    parsed_df = log_files.parse_log_lines(make_numbered_lines(spark, lines))
    fields = (
        "req_time",
        "query_text",
        "user_id",
        "created",
        "page_limit",
        "rss",
        "js_events",
    )
    assert tuples(parsed_df, *fields) == [
        (1.5, "é", "7", None, "10", None, 3),
        (12.0, "7", "7", 5, "10.0", "false", None),
    ]


def test_keeps_last_valid_matrix_per_group(spark):
    max_int64 = 2**63 - 1
    last_overrides = {
        "uids": [max_int64, max_int64, 5],
        "rows": [0, 0],
        "cols": [0, 1],
        "data": [3, 4],
    }
    invalid_overrides = [
        {"query": None},
        {"url": "0"},
        {"url": 2**63},
        {"uids": [7, None]},
        {"qhashes": [8.5]},
        {"rows": [1]},
        {"cols": [-1]},
        {"cols": [2**40]},
        {"data": [0]},
        {"data": [1, 1]},
        {"rows": [], "cols": [], "data": []},
    ]
    invalid_lines = [None, json.dumps(MATRIX)[:-1], json.dumps(MATRIX) + "x"]
    invalid_lines += [json.dumps(MATRIX) + suffix for suffix in TRAILING_JSON_FRAGMENTS]
    invalid_lines += [
        to_json_with_overrides(MATRIX, **overrides) for overrides in invalid_overrides
    ]
    lines = [
        to_json_with_overrides(MATRIX, record_part=0),
        to_json_with_overrides(MATRIX, **last_overrides, foc="ignored"),
        *invalid_lines,
    ]

    parsed = matrix_files.parse_matrix_lines(make_numbered_lines(spark, lines))
    assert tuples(parsed.rows) == [(1, 0, max_int64, 8, 7)]
    assert tuples(parsed.rejects) == list(enumerate(invalid_lines, start=2))


def test_dictionary_keeps_last_text_per_id_verbatim(spark):
    valid_lines = ["1\told", "01\t a\t%09 ", "1\t a\t%09 ", "-2\t"]
    invalid_lines = [None, "3", "+3\tx", " 3\tx", "3.0\tx", f"{2**63}\tx", "\tx"]
    lines_df = make_numbered_lines(spark, valid_lines + invalid_lines)
    parsed = dictionary_files.parse_dictionary_lines(lines_df, escaped=False)
    assert tuples(parsed.rows) == [(-2, "", 1, 1), (1, " a\t%09 ", 3, 2)]
    assert tuples(parsed.rejects) == list(
        enumerate(invalid_lines, start=len(valid_lines))
    )


def test_lines_are_ordered_by_file_name_and_position(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 64)
    (tmp_path / "a").write_text("1\tfirst file\n" * 40 + "2\tend of the first file\n")
    (tmp_path / "b").write_text("".join(f"1\tline {i}\n" for i in range(30)))
    parsed = dictionary_files.parse_dictionary_lines(
        read_lines(spark, str(tmp_path)), False
    )
    texts = tuples(parsed.rows, "query_id", "query_text")
    assert texts == [(1, "line 29"), (2, "end of the first file")]


def test_stats_use_last_valid_line_without_merging_fields(spark):
    valid_lines = [
        '1\t{"js": 1, "record_part": 4}',
        '1\t{"rss": 0.5,\t"ip": [3, null, -1, 3]}',
        "2\t{}",
    ]
    invalid_lines = [None, '1\t{"js": 0', "1\tnull", "1\t[]", "x\t{}", "{}"]
    invalid_lines += ["1\t{}" + suffix for suffix in TRAILING_JSON_FRAGMENTS]
    parsed = stats_files.parse_stat_lines(
        make_numbered_lines(spark, valid_lines + invalid_lines)
    )
    stats = tuples(parsed.rows, "user_id", "no_js_rate", "rss_rate", "ips")
    assert stats == [(1, None, 0.5, [-1, 3]), (2, None, None, None)]
    assert tuples(parsed.rejects) == list(
        enumerate(invalid_lines, start=len(valid_lines))
    )


def test_dictionary_file_round_trip(spark, tmp_path):
    dictionary_df = build_query_dictionary(
        make_df(spark, "query_text string", zip(EDGE_CASE_TEXTS * 2))
    )
    dictionary_files.write_dictionary(dictionary_df, str(tmp_path / "out"))
    entries = dictionary_files.parse_dictionary_entries(
        read_lines(spark, str(tmp_path / "out")), True
    )
    assert_same_rows(entries.rows.select(*dictionary_df.columns), dictionary_df)


def write_matrices(table, folder):
    groups_df = matrices.summarise_groups(table).withColumn(
        "kind", matrices.group_kind_expr(SMALL_SETTINGS)
    )
    output_dirs = str(folder / "focused_groups"), str(folder / "rest_groups")
    matrix_files.write_matrices(matrices.index_cells(table), groups_df, *output_dirs)


def test_normalizes_numeric_literals_in_string_fields(spark):
    expected_by_literal = {
        "7": "7",
        "true": "true",
        "10.0": "10.0",
        "1.50": "1.5",
        "1e3": "1000.0",
        "0.0001": "1.0E-4",
        "12345678.5": "1.23456785E7",
        '"1.50"': "1.50",
    }
    template = (
        '{{"time": 1, "query": {0}, "user": {{"id": {0}}}, "result": [], "limit": {0}}}'
    )
    lines_df = make_df(
        spark,
        "given string, raw_line string",
        [(literal, template.format(literal)) for literal in expected_by_literal],
    )
    parsed_df = log_files.parse_log_lines(lines_df).select(
        "given", "query_text", "user_id", "page_limit"
    )
    assert {literal: set(texts) for literal, *texts in parsed_df.collect()} == {
        literal: {text} for literal, text in expected_by_literal.items()
    }
