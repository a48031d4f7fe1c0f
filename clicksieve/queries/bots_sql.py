"""DuckDB reference SQL for :mod:`clicksieve.queries.bots`."""

from clicksieve.queries.shared_sql import (
    BOTS_CTE,
    CUTOFF,
    DETECTION_CTE,
    EVIDENCE_CTE,
    PERCENTAGE_COLUMNS,
    REQUESTS_CTE,
    REQUESTS_FROM_LINES_CTE,
    TOTAL_CLICKS,
    USER_STATS_CTE,
)

DETECT_BOTS_END_TO_END = f"""
WITH RECURSIVE {REQUESTS_CTE}, {BOTS_CTE}
SELECT g.query_text, g.url, user_id, rule, n_users AS group_users
FROM bots JOIN summaries USING (g)"""

REPORT_BOTS_FROM_LOGS = f"""
WITH RECURSIVE {REQUESTS_FROM_LINES_CTE}, {BOTS_CTE}, {USER_STATS_CTE}, {EVIDENCE_CTE}
SELECT g.query_text, g.url, if(focusness > 0.9, 'focused', 'correlated') AS rule, n_bots, focusness,
       {PERCENTAGE_COLUMNS}
FROM evidence JOIN summaries USING (g)"""

REMOVE_BOT_TRAFFIC = f"""
WITH RECURSIVE {REQUESTS_CTE}, {BOTS_CTE}
SELECT user_id, query_text, req_time, ip, folder, {TOTAL_CLICKS} AS n_clicks
FROM requests ANTI JOIN bots USING (user_id)"""

DISPLACED_TOP_RESULTS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {BOTS_CTE},
clicked AS (
    SELECT query_text, url, sum(n_clicks)::BIGINT AS n,
           sum(if(user_id IN (SELECT user_id FROM bots), 0, n_clicks))::BIGINT AS clean
    FROM observations WHERE req_time >= {CUTOFF} AND url IS NOT NULL GROUP BY ALL),
tops AS (SELECT DISTINCT ON (query_text) * FROM clicked ORDER BY n DESC, url),
rightful AS (
    SELECT DISTINCT ON (query_text) * FROM clicked WHERE clean > 0 ORDER BY clean DESC, url)
SELECT query_text, t.url AS top_url, t.n AS top_clicks, t.clean AS top_clean_clicks,
       r.url AS displaced_url, coalesce(r.clean, 0) AS displaced_clean_clicks
FROM tops t LEFT JOIN rightful r USING (query_text) WHERE t.url IS DISTINCT FROM r.url"""

MERGE_WATCHLIST = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE},
standing AS (
    SELECT user_id, query_text, url, min(listed_at) AS earliest, max(listed_at) AS latest
    FROM watchlist WHERE user_id IS NOT NULL AND query_text IS NOT NULL GROUP BY ALL),
detected AS (SELECT *, TIMESTAMPTZ '2014-10-09 00:00:00+00' AS listed_at FROM members)
SELECT coalesce(s.user_id, d.user_id) AS user_id,
       coalesce(s.query_text, d.query_text) AS query_text,
       coalesce(s.url, d.url) AS url, least(earliest, listed_at) AS first_listed,
       greatest(latest, listed_at) AS last_listed,
       CASE WHEN s.user_id IS NULL THEN 'new' WHEN d.user_id IS NULL THEN 'kept' ELSE 'renewed' END
           AS status
FROM standing s FULL JOIN detected d
  ON s.user_id = d.user_id AND s.query_text = d.query_text AND s.url IS NOT DISTINCT FROM d.url"""

DETECTION_QUALITY = f"""
WITH RECURSIVE {REQUESTS_CTE}, {BOTS_CTE},
verdicts AS (
    SELECT user_id, first(verdict ORDER BY reviewed_at DESC, verdict) AS verdict
    FROM review_labels WHERE verdict IN ('bot', 'human') GROUP BY user_id),
user_sets AS (
    SELECT 'suspect' AS user_set, user_id FROM members
    UNION SELECT rule, user_id FROM bots
    UNION SELECT 'any_rule', user_id FROM bots),
findable AS (FROM verdicts SEMI JOIN current_requests USING (user_id) WHERE verdict = 'bot')
SELECT user_set, count(user_id) AS n_users, count(*) FILTER (verdict = 'bot') AS n_bots,
       count(*) FILTER (verdict = 'human') AS n_humans,
       n_bots / nullif(n_bots + n_humans, 0) AS bot_precision,
       n_bots / nullif((SELECT count(*) FROM findable), 0) AS bot_recall
FROM (SELECT unnest(['suspect', 'focused', 'correlated', 'any_rule']) AS user_set)
LEFT JOIN user_sets USING (user_set) LEFT JOIN verdicts USING (user_id)
GROUP BY user_set"""

EXPLAIN_USER_VERDICTS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {BOTS_CTE},
clickers AS (
    SELECT DISTINCT {{query_text: query_text, url: url}} AS g, user_id FROM observations
    WHERE req_time >= {CUTOFF}),
steps AS (
    SELECT user_id, g,
           CASE WHEN kld <= 0.05 THEN 1 WHEN crowd <= 100 THEN 2 WHEN NOT (p > q OR c > h) THEN 3
                WHEN user_id NOT IN (SELECT user_id FROM submitted) THEN 4
                WHEN focusness <= 0.9 AND least(n_users, n_distinct_queries) < 3 THEN 5
                WHEN focusness <= 0.9 AND k IS NULL THEN 6
                WHEN rule IS NULL THEN 7 ELSE 8 END AS step
    FROM clickers
    JOIN (SELECT {{query_text: query_text, url: url}} AS g, kld, n_users AS crowd, p, q, c, h
          FROM scored) USING (g)
    LEFT JOIN summaries USING (g) LEFT JOIN (SELECT g, k FROM correlated) USING (g)
    LEFT JOIN bots USING (g, user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY step DESC, g.query_text, g.url NULLS FIRST) = 1)
SELECT user_id,
       coalesce(['ordinary_query', 'few_users', 'not_growing', 'no_submissions', 'small_matrix',
                 'no_pattern', 'not_chosen', 'bot'][step], 'no_observations') AS outcome,
       g.query_text, g.url
FROM (SELECT DISTINCT user_id FROM requests) LEFT JOIN steps USING (user_id)"""

# Blocklist input: request counts per IP address and user, with a bot flag.
ADDRESS_USES = f"""
WITH RECURSIVE {REQUESTS_CTE}, {BOTS_CTE}
SELECT ip, user_id, user_id IN (SELECT user_id FROM bots) AS is_bot, count(*) AS n_requests
FROM requests GROUP BY ALL"""
