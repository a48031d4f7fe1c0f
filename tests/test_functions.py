from datetime import date

import pyarrow as pa
from hypothesis import settings
from pyspark.sql.functions import col

from clicksieve.functions import text, times
from tests.builders import EDGE_CASE_TEXTS, at, make_df
from tests.compare import tuples


def apply_to_values(spark, column_fn, values) -> dict:
    df = make_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", column_fn("value")).collect())


def test_escaped_fields_contain_no_delimiters_and_round_trip(spark):
    escaped = apply_to_values(
        spark, lambda name: text.escape_field(col(name)), EDGE_CASE_TEXTS
    )
    assert not set("\t\r\n") & set("".join(escaped.values()))
    unescaped = apply_to_values(
        spark, lambda name: text.unescape_field(col(name)), escaped.values()
    )
    assert [unescaped[escaped[value]] for value in EDGE_CASE_TEXTS] == EDGE_CASE_TEXTS


def test_extracts_host_from_url(spark):
    expected = {
        "HTTP://Shop.Example:80/a": "shop.example",
        "shop.example?q=1": "shop.example",
        "go/?to=https://b.example#top": "b.example",
        "http://Ä.example/": "Ä.example",
        "file:///tmp": "",
        "": "",
    }
    assert apply_to_values(spark, text.url_host, expected) == expected


def test_maps_only_ipv4_addresses_to_subnets(spark):
    non_ipv4 = [
        "2001:db8::1",
        "1.2.3",
        "1.2.3.4.5",
        "1.2.3.4444",
        "1.2.3.4\n",
        " 1.2.3.4",
        "",
    ]
    expected = {"192.0.2.7": "192.0.2.0/24", "001.999.2.3": "001.999.2.0/24"}
    expected |= {value: value for value in non_ipv4}
    assert apply_to_values(spark, text.ip_network, expected) == expected


def test_fold_query_normalizes_case_whitespace_and_unicode(spark):
    expected = {
        " CAFE\u0301\t\r\n Noir ": "café noir",
        "ΟΔΟΣ": "οδος",
        "no\u00a0break\u00a0": "no\u00a0break\u00a0",
        "\t": "",
        None: None,
    }
    assert apply_to_values(spark, text.fold_query, expected) == expected


def test_bucket_start_rounds_down_and_returns_null_on_overflow(spark):
    df = make_df(spark, "time double", [(-0.5,), (3599.999,), (3600.0,), (1e300,)])
    buckets_df = df.select(times.bucket_start("time", times.HOUR))
    assert tuples(buckets_df) == [(None,), (-3600,), (0,), (3600,)]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    df = make_df(spark, "moment timestamp", [(at(times.DAY - 1),), (at(-1),)])
    dates = tuples(df.select(times.utc_date("moment")))
    assert dates == [(date(1969, 12, 31),), (date(1970, 1, 1),)]
