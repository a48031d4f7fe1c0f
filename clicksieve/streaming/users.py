"""Streaming jobs for per-user running statistics and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    md5,
    session_window,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from clicksieve.functions.requests import in_current_folder, total_clicks
from clicksieve.functions.times import MINUTE
from clicksieve.operators.requests import extract_request_flags, filter_valid_requests
from clicksieve.session import scale_shuffle_partitions
from clicksieve.storage.scratch import materialize, save_table
from clicksieve.streaming.feed import batch_time, is_new, filter_on_time_events
from clicksieve.streaming.job import StreamJob


class RunningUserStats(StreamJob):
    """Maintain exact per-user statistics of current-folder requests, upserted every micro-batch.

    The state has one row for a user's totals and one for each distinct query, IP address and user
    agent, counted in the batch that creates it. State rows therefore stay a fixed size regardless
    of user activity, and are partially aggregated before the shuffle. The aggregation buffers are
    numeric only, because a string would force Spark to sort all requests in each task.
    """

    upserted = ("users",)

    _DISTINCT = {"n_queries": "query_text", "n_ips": "ip", "n_uas": "ua"}
    _FLAGS = {"n_no_js": "no_js", "n_rss": "has_rss", "n_odd_limit": "odd_limit"}
    _SCHEMA = (
        "user_id string, n_requests bigint, n_no_js bigint, n_rss bigint, n_odd_limit bigint,"
        " n_queries bigint, n_ips bigint, n_uas bigint, last_time double, last_query string"
    )

    def __init__(self, spark: SparkSession, root: str, default_limit: str) -> None:
        super().__init__(spark, root)
        self.default_limit = default_limit

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        flagged_df = extract_request_flags(
            filter_valid_requests(stream_df).filter(in_current_folder()),
            self.default_limit,
        )
        facets = map_from_arrays(
            lit(["totals", *self._DISTINCT]), array(lit(""), *self._DISTINCT.values())
        )
        aggregated_df = (
            flagged_df.select("*", explode(facets).alias("facet", "value"))
            .withColumn("batch", batch_time())
            .filter(col("value").isNotNull())
            .groupBy("user_id", "facet", "value")
            .agg(
                is_new("batch").alias("is_new"),
                count("*").alias("n_requests"),
                *(count_if(flag).alias(name) for name, flag in self._FLAGS.items()),
                F.max("req_time").alias("last_time"),
            )
        )
        return {
            "user_stats": self._commit_batches(aggregated_df, self._update).outputMode(
                "update"
            )
        }

    def result(self) -> DataFrame:
        """Return the latest statistics, one row per user."""
        return self.tables.newest_partitions("users", self._SCHEMA)

    def _update(self, batch_df: DataFrame, commit_dir: str) -> None:
        timestamped_query = struct("last_time", col("value").alias("last_query"))
        updates_df = batch_df.groupBy("user_id").agg(
            *(F.max(name).alias(name) for name in ("n_requests", *self._FLAGS)),
            *(
                count_if(col("is_new") & (col("facet") == name)).alias(name)
                for name in self._DISTINCT
            ),
            F.max(when(col("facet") == "n_queries", timestamped_query)).alias("latest"),
        )
        self._upsert(
            commit_dir,
            "users",
            self._SCHEMA,
            ["user_id"],
            materialize(updates_df),
            self._merge,
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows per user. Totals from the state are cumulative; distinct counts are deltas.

        With late-arriving data, the latest query in the update may be older than the stored one.
        """
        latest = F.max(coalesce("latest", struct("last_time", "last_query")))
        return df.groupBy("user_id").agg(
            *(F.max(name).alias(name) for name in ("n_requests", *self._FLAGS)),
            *(F.sum(name).alias(name) for name in self._DISTINCT),
            latest["last_time"].alias("last_time"),
            latest["last_query"].alias("last_query"),
        )


class UserSessions(StreamJob):
    """Sessionize each user's on-time requests, splitting at gaps of more than ``gap`` seconds.

    Spark keeps one small state row per open session and one per *query window*, a session window
    over a single query. The watermark closes and evicts both, a query window no later than its
    session. Closed query windows are buffered in the ``open_queries`` table and counted when their
    session closes. State rows therefore stay a fixed size, even for the unbounded session of the
    cookieless account.
    """

    replaced = ("open_queries",)

    _RUNS = "user_id string, query binary, seen_at double"
    _SESSIONS = (
        "user_id string, start_time double, end_time double,"
        " n_requests bigint, n_queries bigint, n_clicks bigint, n_no_js bigint"
    )

    def __init__(self, spark: SparkSession, root: str, gap: int = 30 * MINUTE) -> None:
        super().__init__(spark, root)
        self.gap = gap

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # A null query identifies the session-level state row.
        query_keys = array_distinct(array(lit(None), unhex(md5("query_text"))))
        closed_windows_df = (
            filter_on_time_events(stream_df)
            .withColumn("query", explode(query_keys))
            .groupBy(
                "user_id", "query", session_window("event_time", f"{self.gap} seconds")
            )
            .agg(
                F.min("req_time").alias("start_time"),
                F.max("req_time").alias("end_time"),
                count("req_time").alias("n_requests"),
                F.sum(total_clicks()).alias("n_clicks"),
                count_if(col("js_events") == 0).alias("n_no_js"),
            )
        )
        non_empty_df = closed_windows_df.filter(col("n_requests") > 0).drop(
            "session_window"
        )
        return {"sessions": self._commit_batches(non_empty_df, self._close)}

    def result(self) -> DataFrame:
        """Return the closed sessions, which on-time requests can no longer extend."""
        return self.tables.appended("sessions", self._SESSIONS)

    def _close(self, batch_df: DataFrame, commit_dir: str) -> None:
        batch_df = materialize(batch_df)
        session_keys = ["user_id", "start_time"]
        sessions_df = batch_df.filter(isnull("query")).drop("query")
        query_windows_df = batch_df.dropna(subset="query").select(
            "user_id", "query", "start_time"
        )
        query_windows_df = scale_shuffle_partitions(
            self.tables.newest("open_queries", self._RUNS).union(query_windows_df)
        )
        session_bounds_df = sessions_df.selectExpr(
            "user_id AS owner", "start_time", "end_time"
        )
        in_session = expr(
            "user_id <=> owner AND seen_at BETWEEN start_time AND end_time"
        )
        # A user's unmatched query windows all belong to their earliest open session.
        distinct_queries = query_windows_df.join(
            session_bounds_df, in_session, "left"
        ).groupBy(*session_keys, "query")
        distinct_queries = materialize(
            distinct_queries.agg(F.min("seen_at").alias("seen_at"))
        )
        query_counts_df = distinct_queries.groupBy(*session_keys).agg(
            count("*").alias("n_queries")
        )
        sessions_df.join(query_counts_df, session_keys).write.parquet(
            f"{commit_dir}/sessions"
        )
        pending_df = distinct_queries.filter(isnull("start_time")).drop("start_time")
        save_table(pending_df, f"{commit_dir}/open_queries")
