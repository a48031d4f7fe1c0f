"""DuckDB reference SQL for the queries in :mod:`clicksieve.queries.detection`."""

from clicksieve.queries.shared_sql import (
    BINS_CTE,
    CUTOFF,
    DETECTION_CTE,
    OBSERVATIONS_CTE,
    REQUESTS_CTE,
    SCORES_CTE,
)

CLICK_OBSERVATIONS = f"""
WITH {REQUESTS_CTE}, {OBSERVATIONS_CTE}
SELECT * EXCLUDE (request), req_time >= {CUTOFF} AS is_current FROM observations"""

CLICK_HISTOGRAM = f"""
WITH {REQUESTS_CTE}, {OBSERVATIONS_CTE}, {BINS_CTE}
SELECT query_text, url, h AS hist_clicks, c AS cur_clicks, n_users FROM bins"""

CLICK_SHARE_CHANGES = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE}
SELECT query_text, url, p AS cur_share, q AS hist_share,
       if(abs(p - q) < 1e-12, 0, p - q) AS rel_change, c - h AS abs_change
FROM shares"""

QUERY_DIVERGENCE = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE}
SELECT query_text, hist_total, cur_total, n_bins, if(abs(max(kld)) < 1e-12, 0, max(kld)) AS kld,
       max(kld) > 0.05 AS anomalous
FROM scored GROUP BY query_text, hist_total, cur_total, n_bins"""

SUSPICIOUS_MEMBERS = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE}
SELECT query_text, url, user_id, sum(n_clicks)::BIGINT AS n_clicks, min(req_time) AS first_time
FROM pair_clicks GROUP BY ALL"""

BACKTEST_DAILY_CUTOFFS = f"""
WITH {REQUESTS_CTE}, {OBSERVATIONS_CTE},
dated AS (
    SELECT *, {CUTOFF} + 86400 * (floor((req_time - {CUTOFF}) / 86400)::BIGINT + unnest(range(8)))
              AS cutoff
    FROM observations),
bins AS (
    SELECT (cutoff, query_text) AS subject, cutoff, query_text, url,
           sum(if(req_time < cutoff, n_clicks, 0))::BIGINT AS h,
           sum(if(req_time >= cutoff, n_clicks, 0))::BIGINT AS c,
           count(DISTINCT user_id) FILTER (req_time >= cutoff) AS n_users
    FROM dated GROUP BY ALL),
{SCORES_CTE}
SELECT cutoff, query_text, url, kld, n_users, h AS hist_clicks, c AS cur_clicks FROM pairs"""

SWEEP_THRESHOLDS = f"""
WITH {REQUESTS_CTE}, {OBSERVATIONS_CTE}, {BINS_CTE}, {SCORES_CTE},
grid AS (
    SELECT min_kld, unnest([10, 100, 1000]) AS min_users
    FROM (SELECT unnest([0.05, 1, 2, 5])::DOUBLE AS min_kld)),
activity AS (
    SELECT user_id, count(*) AS submits, count(DISTINCT query_text) AS n_queries
    FROM current_requests WHERE folder = 'current' GROUP BY ALL),
flagged AS (
    SELECT DISTINCT min_kld, min_users, (s.query_text, s.url) AS g, user_id
    FROM grid JOIN scored s ON kld > min_kld AND n_users > min_users AND (p > q OR c > h)
    JOIN observations o ON o.query_text = s.query_text AND o.url IS NOT DISTINCT FROM s.url
    WHERE req_time >= {CUTOFF}),
judged AS (
    SELECT *, sum(if(n_queries = 1, submits, 0)) OVER w / sum(submits) OVER w AS focusness
    FROM flagged LEFT JOIN activity USING (user_id)
    WINDOW w AS (PARTITION BY min_kld, min_users, g))
SELECT min_kld, min_users, count(DISTINCT g) AS n_groups, count(user_id) AS n_memberships,
       count(DISTINCT user_id) AS n_users, count(DISTINCT g) FILTER (focusness > 0.9) AS n_focused
FROM grid LEFT JOIN judged USING (min_kld, min_users) GROUP BY ALL"""

PAIRS_ON_FOLDED_QUERIES = rf"""
WITH {REQUESTS_CTE}, {OBSERVATIONS_CTE},
bins AS (
    SELECT trim(regexp_replace(lower(nfc_normalize(query_text)), '[ \t\r\n]+', ' ', 'g'), ' ')
               AS subject,
           url, sum(if(req_time < {CUTOFF}, n_clicks, 0))::BIGINT AS h,
           sum(if(req_time >= {CUTOFF}, n_clicks, 0))::BIGINT AS c,
           count(DISTINCT user_id) FILTER (req_time >= {CUTOFF}) AS n_users,
           count(DISTINCT query_text) FILTER (req_time >= {CUTOFF}) AS n_spellings
    FROM observations GROUP BY ALL),
{SCORES_CTE}
SELECT subject AS folded_query, url, kld, n_users, c AS cur_clicks, n_spellings FROM pairs"""
