"""DuckDB SQL equivalents of the queries in :mod:`clicksieve.queries.watchlist`."""

from clicksieve.queries.shared_sql import (
    CELLS_CTE,
    GROUPS_CTE,
    IS_LISTED,
    LISTED_CTE,
    REQUESTS_CTE,
    TOTAL_CLICKS,
    USER_STATS_CTE,
)

_WATCHLIST_CTES = f"""{REQUESTS_CTE}, {LISTED_CTE},
members AS (SELECT *, count(*) OVER (PARTITION BY query_text, url) AS n_members FROM listed)"""

SUSPECT_REQUESTS = f"""
WITH {_WATCHLIST_CTES}
SELECT user_id, query_text, req_time, ip, coalesce(ua, '') AS ua, js_events = 0 AS no_js,
       rss IS NOT NULL AS has_rss, page_limit <> '10' AS odd_limit
FROM requests WHERE folder = 'current' AND {IS_LISTED}"""

GROUP_CELLS = f"""
WITH {_WATCHLIST_CTES}, {CELLS_CTE}
SELECT g.query_text, g.url, user_id, cell_query,
       (dense_rank() OVER (PARTITION BY g ORDER BY cell_query) - 1)::INT AS row_index,
       (dense_rank() OVER (PARTITION BY g ORDER BY user_id) - 1)::INT AS col_index, submits
FROM cells"""

GROUP_FOCUSNESS = f"""
WITH {_WATCHLIST_CTES}, {CELLS_CTE}, {GROUPS_CTE}
SELECT query_text, url, n_members, coalesce(s.n_users, 0) AS n_users,
       coalesce(n_distinct_queries, 0) AS n_queries, coalesce(s.traffic, 0) AS traffic, focusness,
       CASE WHEN focusness IS NULL THEN 'idle' WHEN focusness > 0.9 THEN 'focused'
            WHEN s.n_users < 3 OR n_distinct_queries < 3 THEN 'skipped' ELSE 'eligible' END AS route
FROM (SELECT DISTINCT query_text, url, n_members FROM members) m
LEFT JOIN summaries s ON g.query_text = m.query_text AND g.url IS NOT DISTINCT FROM m.url"""

GROUP_SHARED_VALUES = f"""
WITH {_WATCHLIST_CTES}, {USER_STATS_CTE},
used AS (
    SELECT user_id, 'ip' AS feature, unnest(ips) AS top_value FROM stats
    UNION ALL SELECT user_id, 'ua', unnest(uas) FROM stats)
SELECT query_text, url, feature, top_value, count(*) AS n_sharing,
       100 * count(*) / n_members AS shared_pct
FROM members JOIN used USING (user_id) GROUP BY query_text, url, feature, top_value, n_members
QUALIFY row_number() OVER (
    PARTITION BY query_text, url, feature ORDER BY n_sharing DESC, top_value) = 1"""

GROUP_FEATURE_AVERAGES = f"""
WITH {_WATCHLIST_CTES}, {USER_STATS_CTE}
SELECT query_text, url, n_members, count(n_requests) AS n_with_stats,
       100 * avg(no_js_rate) AS no_js_pct, 100 * avg(rss_rate) AS rss_pct,
       100 * avg(limit_rate) AS limit_pct, median(tspan) AS median_tspan
FROM members LEFT JOIN stats USING (user_id) GROUP BY ALL"""

ACCOUNT_CREATION_BURSTS = f"""
WITH {_WATCHLIST_CTES}, {USER_STATS_CTE},
dated AS (
    SELECT query_text, url, count(*) OVER (PARTITION BY query_text, url) AS n_dated,
           signed_up AS burst_start,
           count(*) OVER (PARTITION BY query_text, url ORDER BY signed_up
                          RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS burst_users
    FROM members JOIN stats USING (user_id) WHERE signed_up IS NOT NULL)
SELECT *, burst_users / n_dated AS burst_share FROM dated
QUALIFY row_number() OVER (PARTITION BY query_text, url ORDER BY burst_users DESC, burst_start) = 1
"""

SUSPECT_TRAFFIC_BY_HOUR = f"""
WITH {_WATCHLIST_CTES},
marked AS (SELECT *, {TOTAL_CLICKS} AS clicks, {IS_LISTED} AS is_listed FROM requests)
SELECT (floor(req_time / 3600) * 3600)::BIGINT AS hour_start, count(*) AS n_requests,
       count(DISTINCT user_id) AS n_users, sum(clicks)::BIGINT AS n_clicks,
       count(*) FILTER (is_listed) AS listed_requests,
       count(DISTINCT user_id) FILTER (is_listed) AS listed_users,
       sum(if(is_listed, clicks, 0))::BIGINT AS listed_clicks, avg(is_listed::INT) AS listed_share
FROM marked GROUP BY hour_start"""

AGENT_LIFT = f"""
WITH {_WATCHLIST_CTES},
usage AS (
    SELECT DISTINCT user_id, coalesce(ua, '') AS ua, {IS_LISTED} AS is_listed
    FROM requests WHERE folder = 'current')
SELECT ua, count(*) FILTER (is_listed) AS listed_users,
       count(*) FILTER (NOT is_listed) AS other_users,
       ((listed_users + 1) / (SELECT count(DISTINCT user_id) + 2 FROM usage WHERE is_listed))
       / ((other_users + 1) / (SELECT count(DISTINCT user_id) + 2 FROM usage WHERE NOT is_listed))
           AS lift
FROM usage GROUP BY ua"""
