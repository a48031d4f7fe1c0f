"""DuckDB reference SQL for the final results of the queries in :mod:`clicksieve.queries.live`."""

from clicksieve.queries.shared_sql import (
    CUTOFF,
    DAY_START,
    DETECTION_CTE,
    LISTED_CTE,
    REQUESTS_CTE,
    REQUESTS_FROM_LINES_CTE,
    TOTAL_CLICKS,
)

_ON_TIME_REQUESTS_CTE = f"""{REQUESTS_CTE},
timely AS (SELECT * FROM requests WHERE epoch(arrived) - req_time BETWEEN 0 AND 10800)"""

STREAM_INGEST_LOGS = f"""
WITH {REQUESTS_FROM_LINES_CTE}
SELECT folder, file_name, count(*) FILTER (status = 'valid') AS n_accepted,
       count(*) FILTER (status <> 'valid') AS n_rejected,
       sum(if(status = 'valid', {TOTAL_CLICKS}, 0))::BIGINT AS n_clicks,
       min(req_time) FILTER (status = 'valid') AS first_time,
       max(req_time) FILTER (status = 'valid') AS last_time
FROM checked GROUP BY folder, file_name"""

STREAM_DROP_REDELIVERIES = f"""
WITH {_ON_TIME_REQUESTS_CTE}
SELECT user_id, query_text, req_time, ip, ua, len(results)::INT AS n_results
FROM (SELECT DISTINCT * EXCLUDE (folder, arrived) FROM timely)"""

STREAM_PAIR_ALERTS = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE},
joined AS (
    SELECT query_text, url, user_id, min(request.arrived) AS since FROM pair_clicks GROUP BY ALL)
SELECT p.query_text, p.url, kld, n_users, c AS cur_clicks,
       list(since ORDER BY since)[101] AS crowded_at
FROM pairs p JOIN joined j ON p.query_text = j.query_text AND p.url IS NOT DISTINCT FROM j.url
GROUP BY ALL"""

STREAM_USER_STATS = f"""
WITH {REQUESTS_CTE}
SELECT user_id, count(*) AS n_requests, count(*) FILTER (js_events = 0) AS n_no_js,
       count(rss) AS n_rss, count(*) FILTER (page_limit <> '10') AS n_odd_limit,
       count(DISTINCT query_text) AS n_queries, count(DISTINCT ip) AS n_ips,
       count(DISTINCT coalesce(ua, '')) AS n_uas, max(req_time) AS last_time,
       last(query_text ORDER BY req_time, query_text) AS last_query
FROM requests WHERE folder = 'current' GROUP BY user_id"""

STREAM_USER_SESSIONS = f"""
WITH {_ON_TIME_REQUESTS_CTE},
pauses AS (
    SELECT *, req_time - lag(req_time) OVER (PARTITION BY user_id ORDER BY req_time) AS pause
    FROM timely),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY req_time) AS visit
    FROM pauses)
SELECT user_id, min(req_time) AS start_time, max(req_time) AS end_time, count(*) AS n_requests,
       count(DISTINCT query_text) AS n_queries, sum({TOTAL_CLICKS})::BIGINT AS n_clicks,
       count(*) FILTER (js_events = 0) AS n_no_js
FROM numbered GROUP BY user_id, visit"""

STREAM_QUERY_SURGES = f"""
WITH {_ON_TIME_REQUESTS_CTE},
hours AS (
    SELECT query_text, (floor(req_time / 3600) * 3600)::BIGINT AS hour_start, count(*) AS n_requests
    FROM timely WHERE req_time >= {CUTOFF} GROUP BY ALL),
history AS (SELECT query_text, count(*) AS n FROM requests WHERE req_time < {CUTOFF} GROUP BY ALL)
SELECT hours.*, coalesce(n, 0) AS hist_requests, 336 * n_requests / (hist_requests + 1) AS ratio
FROM hours LEFT JOIN history USING (query_text) WHERE n_requests >= 20 AND ratio > 10"""

STREAM_IP_RATE_ALERTS = f"""
WITH {_ON_TIME_REQUESTS_CTE}
SELECT ip, window_start, count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
       count(DISTINCT query_text) AS n_queries
FROM (SELECT *, (floor(req_time / 300) * 300)::BIGINT - unnest([0, 300]) AS window_start
      FROM timely)
WHERE ip IS NOT NULL GROUP BY ip, window_start HAVING n_requests > 20"""

STREAM_WATCHLIST_HITS = f"""
WITH {REQUESTS_CTE}, {LISTED_CTE}
SELECT l.query_text, l.url, {DAY_START} AS day_start, count(*) AS n_requests,
       count(DISTINCT user_id) AS n_users,
       count(*) FILTER (r.query_text = l.query_text) AS on_target
FROM requests r JOIN listed l USING (user_id) GROUP BY ALL"""
