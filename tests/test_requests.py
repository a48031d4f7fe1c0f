from itertools import product

from clicksieve.operators import requests
from clicksieve.operators.clicks import extract_click_observations
from tests.builders import CUTOFF, at, entry, log, make_request, users
from tests.compare import tuples


def test_status_reports_first_validation_failure(spark):
    cases = [
        ("valid", make_request("", "", None, -5.0, created=None, js_events=None)),
        ("bad_time", make_request(None, None, time=None)),
        ("bad_time", make_request(time=float("nan"))),
        ("bad_time", make_request(time=float("inf"))),
        ("bad_time", make_request(time=float("-inf"))),
        ("no_query", make_request(None, None)),
        ("no_user", make_request(None, results=None)),
        ("bad_results", make_request(results=None)),
    ]
    requests_df = log(spark, (row | {"ua": expected} for expected, row in cases))
    statuses = tuples(requests.add_validation_status(requests_df), "ua", "status")
    assert statuses == sorted((expected, expected) for expected, _ in cases)
    assert tuples(requests.filter_valid_requests(requests_df), "ua") == [("valid",)]


def test_validates_and_flattens_all_short_result_pages(spark):
    entries = [None, *(entry(url, n) for url in (None, "", "a") for n in (None, 0, 2))]
    pages = [
        list(page) for length in range(4) for page in product(entries, repeat=length)
    ]
    expected_times, expected_observations = [], []
    for page_index, page in enumerate(pages):
        with_click_list = [item for item in page if item and item["clicks"] is not None]
        if all(item["url"] is not None for item in with_click_list):
            expected_times.append((float(page_index),))
            clicks = sorted(
                (item["url"], 2) for item in with_click_list if item["clicks"]
            )
            expected_observations += [
                (page_index, *click)
                for click in (clicks if with_click_list else [(None, 1)])
            ]

    requests_df = log(
        spark,
        (make_request(time=float(n), results=page) for n, page in enumerate(pages)),
    )
    valid_df = requests.filter_valid_requests(requests_df.repartition(2).checkpoint())
    assert tuples(valid_df, "req_time") == expected_times
    assert (
        tuples(extract_click_observations(valid_df), "req_time", "url", "n_clicks")
        == expected_observations
    )


def test_flags_are_null_when_source_fields_are_null(spark):
    rows = [
        make_request("a", js_events=0, rss="false", page_limit="10.0"),
        make_request("b", js_events=3, ua="browser"),
        make_request("c", js_events=None, page_limit=None),
    ]
    flags_df = requests.extract_request_flags(log(spark, rows), "10")
    assert tuples(flags_df, "user_id", "ua", "no_js", "has_rss", "odd_limit") == [
        ("a", "", True, True, True),
        ("b", "browser", False, False, False),
        ("c", "", None, False, None),
    ]


def test_suspect_requests_are_filtered_by_folder_and_not_duplicated(spark):
    rows = [
        make_request("a", "early", time=5.0, folder="current"),
        make_request("a", "misfiled", folder="history"),
        make_request("b", "someone else"),
    ]
    suspect_requests_df = requests.suspect_requests(
        log(spark, rows), users(spark, "aa"), "10"
    )
    assert tuples(suspect_requests_df, "query_text") == [("early",)]


def test_deduplication_ignores_only_folder_and_arrival_time(spark):
    rows = [
        make_request(ip=None),
        make_request(ip=None, folder="history", arrived=at(1500)),
        make_request(ip=None, results=[entry("x", 2)]),
    ]
    deduplicated_df = requests.deduplicate_requests(log(spark, rows), CUTOFF)
    assert tuples(deduplicated_df, "n_copies", "first_arrived", "period") == [
        (1, at(2000), "current"),
        (2, at(1500), "current"),
    ]
