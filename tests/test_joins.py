from pyspark.sql.functions import col

from clicksieve.operators import joins
from tests.builders import make_df
from tests.compare import tuples


def make_users(spark, start: int, end: int, step: int = 1):
    return spark.range(start, end, step).select(
        col("id").cast("string").alias("user_id")
    )


def test_null_join_key_matches_null_but_not_empty_string(spark):
    left_df = make_df(spark, "url string, n int", [(None, 1), ("", 2), ("x", 3)])
    right_df = make_df(spark, "url string, tag string", [(None, "no click")])
    assert tuples(joins.null_safe_join(left_df, right_df, ["url"])) == [
        (None, 1, "no click")
    ]
    assert tuples(joins.semi_join(left_df, right_df.select("url"))) == [(None, 1)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    users_df = make_users(spark, 0, 100_000)
    keys_df = make_users(spark, 0, 100_000, 10)
    candidates = set(tuples(joins.bloom_filter_rows(users_df, keys_df)))
    assert set(tuples(keys_df)) <= candidates and len(candidates) < 10_050


def test_bloom_filter_stays_selective_at_load_factor_of_100_million_keys(
    spark, monkeypatch
):
    n_keys = 100_000_000 >> (joins._FILTER_BITS - 10)
    monkeypatch.setattr(joins, "_FILTER_BITS", 10)
    unmatched_df = make_users(spark, -100_000, 0)
    keys_df = make_users(spark, 0, n_keys)
    assert joins.bloom_filter_rows(unmatched_df, keys_df).count() < 3000


def test_bloom_filter_scales_with_key_count_and_is_bit_packed(spark, monkeypatch):
    filters, build_filter = [], joins._filter_pages
    monkeypatch.setattr(
        joins,
        "_filter_pages",
        lambda *args: filters.append(build_filter(*args)) or filters[-1],
    )
    for n_keys in (200_000, 800_000):
        unmatched_df = make_users(spark, -100_000, 0)
        keys_df = make_users(spark, 0, n_keys)
        assert joins.bloom_filter_rows(unmatched_df, keys_df).count() < 1500
        assert 1.2 < filters[-1].toArrow().nbytes / n_keys < 1.4


def test_bloom_filter_is_built_only_when_keys_exceed_broadcast_threshold(spark, capsys):
    for n_keys, is_filtered in ((1000, False), (30_000_000, True)):
        joins.semi_join(spark.range(10**9), spark.range(n_keys)).explain()
        assert ("key_words" in capsys.readouterr().out) == is_filtered


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "_FILTER_BITS", 1)
    users_df = make_users(spark, 0, 2000)
    keys_df = make_users(spark, 0, 2000, 10)
    assert 300 < joins.bloom_filter_rows(users_df, keys_df).count() < 2000
    assert tuples(joins.semi_join(users_df, keys_df.union(keys_df))) == tuples(keys_df)
    flags = dict(tuples(joins.flag_users_without_shuffle(users_df, keys_df, "wanted")))
    assert flags == {str(i): i % 10 == 0 for i in range(2000)}


def test_tiled_join_yields_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    df = make_df(
        spark, "key string, size int, a int", [("k", 15, n) for n in range(15)]
    )
    pairs_df = joins.tiled_join(df, df.withColumnRenamed("a", "b"), ["key"], "size")
    assert tuples(pairs_df, "a", "b") == [(a, b) for a in range(15) for b in range(15)]
