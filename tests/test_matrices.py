from clicksieve.operators import matrices
from clicksieve.operators.requests import extract_request_flags
from tests.builders import SMALL_SETTINGS, cells, make_df, log
from tests.compare import tuples

MEMBERS = "query_text string, url string, user_id string"


def test_focusness_is_traffic_share_of_single_query_users(spark):
    groups = {
        "different single queries": {"u": {"a": 5}, "v": {"b": 3}},
        "just at the threshold": {"u": {"a": 18}, "v": {"a": 1, "b": 1}},
        "one stray query": {"u": {"a": 99, "b": 1}},
        "three by three": {"u": {"a": 1, "b": 1}, "v": {"b": 1, "c": 1}, "w": {"a": 4}},
    }
    members = [
        (group, None, user)
        for group, submits_by_user in groups.items()
        for user in submits_by_user
    ]
    members = make_df(spark, MEMBERS, [*members, ("without submissions", None, "u")])
    routed_df = matrices.route_groups(members, cells(spark, groups), SMALL_SETTINGS)
    assert tuples(routed_df, "query_text", "traffic", "focusness", "route") == [
        ("different single queries", 8, 1.0, "focused"),
        ("just at the threshold", 20, 0.9, "skipped"),
        ("one stray query", 100, 0.0, "skipped"),
        ("three by three", 8, 0.5, "eligible"),
        ("without submissions", 0, None, "idle"),
    ]
