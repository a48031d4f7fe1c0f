"""Alerts on live traffic. Each alert is emitted once, when the watermark closes its window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from clicksieve.functions.numbers import sum_if
from clicksieve.functions.requests import is_current
from clicksieve.functions.times import DAY, HOUR, MINUTE, bucket_start
from clicksieve.operators import GROUP
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.requests import filter_valid_requests
from clicksieve.streaming.feed import (
    HEARTBEAT,
    event_window,
    filter_on_time_events,
    window_start,
)
from clicksieve.streaming.job import StreamJob


def count_historical_requests(requests: DataFrame, cutoff: float) -> DataFrame:
    """Count requests per query before the cutoff, as the baseline for :class:`QuerySurgeAlerts`."""
    history = requests.filter(~is_current(cutoff))
    return history.groupBy("query_text").agg(count("*").alias("hist_requests"))


class QuerySurgeAlerts(StreamJob):
    """Alerts when a query's hourly request rate exceeds ``min_ratio`` times its historical rate."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: DataFrame,
        cutoff: float,
        history_hours: int = 336,
        min_requests: int = 20,
        min_ratio: float = 10.0,
    ) -> None:
        super().__init__(spark, root)
        self.history = history
        self.cutoff = cutoff
        self.history_hours = history_hours
        self.min_requests = min_requests
        self.min_ratio = min_ratio

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        current_events = feed.filter(
            is_current(self.cutoff) | (col("folder") == HEARTBEAT)
        )
        hourly_counts = (
            filter_on_time_events(current_events)
            .groupBy("query_text", event_window(HOUR, HOUR))
            .agg(count("query_text").alias("n_requests"))
            .filter(col("n_requests") >= self.min_requests)
            .select("query_text", window_start().alias("hour_start"), "n_requests")
        )
        ratio = self.history_hours * col("n_requests") / (col("hist_requests") + 1)
        alerts = (
            null_safe_join(hourly_counts, self.history, ["query_text"], "left")
            .fillna({"hist_requests": 0})
            .withColumn("ratio", ratio)
            .filter(col("ratio") > self.min_ratio)
        )
        return {"alerts": self._append_to(alerts, "alerts")}

    def result(self) -> DataFrame:
        """Return the alerts for all closed hourly windows."""
        metrics_schema = "n_requests bigint, hist_requests bigint, ratio double"
        return self._appended(
            "alerts", f"query_text string, hour_start bigint, {metrics_schema}"
        )


class IpRateAlerts(StreamJob):
    """Alerts when an IP address sends more than ``max_requests`` requests in a sliding window.

    The state store has one small entry per window, IP and distinct user or query, which keeps the
    counts exact and avoids skew by spreading a high-volume IP across all tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_requests: int = 20,
        width: int = 10 * MINUTE,
        slide: int = 5 * MINUTE,
    ) -> None:
        super().__init__(spark, root)
        self.max_requests = max_requests
        self.width = width
        self.slide = slide

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        ip_events = feed.filter(col("ip").isNotNull() | (col("folder") == HEARTBEAT))
        facets = posexplode(array("user_id", "query_text")).alias("facet", "value")
        window = event_window(self.width, self.slide)
        is_user_facet = col("facet") == 0
        alerts = (
            filter_on_time_events(ip_events)
            .select("ip", "event_time", facets)
            .groupBy("ip", window, "facet", "value")
            .agg(count("value").alias("n"))
            .groupBy("ip", "window")
            .agg(
                sum_if(is_user_facet, "n").alias("n_requests"),
                count_if(is_user_facet).alias("n_users"),
                count_if(~is_user_facet).alias("n_queries"),
            )
            .filter(col("n_requests") > self.max_requests)
            .withColumn("window_start", window_start())
        )
        return {"alerts": self._append_to(alerts.drop("window"), "alerts")}

    def result(self) -> DataFrame:
        """Return the alerts for all closed windows."""
        metrics_schema = "n_requests bigint, n_users bigint, n_queries bigint"
        return self._appended(
            "alerts", f"ip string, window_start bigint, {metrics_schema}"
        )


class WatchlistHits(StreamJob):
    """Appends one hit per request from a watchlisted user for each group that they are listed in.

    The join key is salted for users in the most groups, because their high fan-out causes skew.
    """

    _SALTED_USERS = 1024
    _MAX_SALTS = 64

    def __init__(self, spark: SparkSession, root: str, members: DataFrame) -> None:
        super().__init__(spark, root)
        self.members = members

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        requests = filter_valid_requests(feed).select(
            "user_id", "req_time", col("query_text").alias("sent")
        )
        group_counts = (
            self.members.groupBy("user_id").count().orderBy(desc("count"), "user_id")
        )
        n_salts = least("count", lit(self._MAX_SALTS)).alias("n_salts")
        hot_keys = broadcast(
            group_counts.limit(self._SALTED_USERS).select("user_id", n_salts)
        )
        requests, members = (
            df.join(hot_keys, "user_id", "left").fillna({"n_salts": 1})
            for df in (requests, self.members)
        )
        requests = requests.withColumn(
            "salt", pmod(xxhash64("req_time", "sent"), "n_salts")
        )
        members = members.withColumn(
            "salt", explode(sequence(lit(0), col("n_salts") - 1))
        )
        hits = requests.join(members, ["user_id", "n_salts", "salt"]).drop(
            "n_salts", "salt"
        )
        return {"hits": self._append_to(hits, "hits")}

    def hits(self) -> DataFrame:
        """Return all hits, with the submitted query in the ``sent`` column."""
        request_schema = "user_id string, req_time double, sent string"
        return self._appended(
            "hits", f"query_text string, url string, {request_schema}"
        )

    def result(self) -> DataFrame:
        """Count hits, distinct users and hits on the group's own query, per group and day."""
        return (
            self.hits()
            .groupBy(*GROUP, bucket_start("req_time", DAY).alias("day_start"))
            .agg(
                count("*").alias("n_requests"),
                count_distinct("user_id").alias("n_users"),
                count_if(col("sent") == col("query_text")).alias("on_target"),
            )
        )
