"""Test verdict explanations on a synthetic log with a user filtered out at each detection step."""

from clicksieve.operators.bots import detect_bots
from clicksieve.operators.explanations import OUTCOMES, explain_verdicts
from tests.builders import SMALL_SETTINGS, entry, log, make_request, make_small_campaign
from tests.compare import tuples


def test_reports_last_detection_step_reached_per_user(spark):
    rows = [
        *make_small_campaign(),
        make_request("gone", time=5.0),
        make_request("empty clicks", results=[entry("x", 0)]),
        make_request("loner", "promo", "q"),
        make_request("loner", "promo", None),
        make_request("misfiled", "promo", "p", folder="history"),
        *(
            make_request(f"steady{n}", "shifted", "old", ts)
            for n in range(3)
            for ts in (5.0, 1100.0)
        ),
        make_request("loner", "shifted", "new"),
        *(
            make_request(f"pair{n}", query)
            for n in range(3)
            for query in ("one", "two")
        ),
        *(
            make_request(f"crowd{n}", query)
            for n in range(3)
            for query in ("news", f"d{n}", f"e{n}")
        ),
    ]
    requests_df = log(spark, rows)
    actual = tuples(
        explain_verdicts(
            requests_df, detect_bots(requests_df, SMALL_SETTINGS), SMALL_SETTINGS
        )
    )
    expected = [
        ("gone", "no_observations", None, None),
        ("h1", "ordinary_query", "weather", "w"),
        ("loner", "few_users", "promo", None),
        ("steady0", "not_growing", "shifted", "old"),
        ("misfiled", "no_submissions", "promo", "p"),
        ("pair0", "small_matrix", "one", "x"),
        ("crowd0", "no_pattern", "news", "x"),
        ("m", "not_chosen", "a", "x"),
        ("s1", "bot", "a", "x"),
    ]
    assert [outcome for _, outcome, *_ in expected] == OUTCOMES
    assert {*expected, ("empty clicks", "no_observations", None, None)} <= set(actual)
    assert [user for user, *_ in actual] == sorted({row["user_id"] for row in rows})
