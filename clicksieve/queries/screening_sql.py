"""DuckDB reference SQL for the exact values that :mod:`clicksieve.queries.screening` estimates."""

from clicksieve.queries.shared_sql import DAY_START, IS_LISTED, LISTED_CTE, REQUESTS_CTE

EXACT_ROLLING_USERS = f"""
WITH {REQUESTS_CTE},
visits AS (
    SELECT query_text, {DAY_START} AS day_start, user_id, count(*) AS n FROM requests GROUP BY ALL),
days AS (
    SELECT query_text, day_start, sum(n)::BIGINT AS n_requests, count(*) AS day_users
    FROM visits GROUP BY ALL)
SELECT d.*, count(DISTINCT user_id) AS week_users
FROM days d JOIN visits v
  ON d.query_text = v.query_text AND v.day_start BETWEEN d.day_start - 6 * 86400 AND d.day_start
GROUP BY ALL"""

EXACT_VALUE_COUNTS = f"""
WITH {REQUESTS_CTE}
SELECT feature, feature_value, count(*) AS n_requests, (SELECT count(*) FROM requests) AS total
FROM (UNPIVOT (SELECT query_text, user_id, ip, ua FROM requests) ON query_text, user_id, ip, ua
      INTO NAME feature VALUE feature_value)
GROUP BY feature, feature_value"""

EXACT_USER_ACTIVITY = f"""
WITH {REQUESTS_CTE}, {LISTED_CTE}
SELECT if({IS_LISTED}, 'listed', 'other') AS cohort, count(*) AS requests,
       count(DISTINCT query_text) AS queries, count(DISTINCT ip) AS ips
FROM requests WHERE folder = 'current' GROUP BY user_id"""
