"""Shared CTEs for the DuckDB reference SQL, with the default settings hard-coded.

Each constant may reference tables defined by the constants above it.
"""

CUTOFF = 1412114400

REQUEST_STATUS = """
    CASE WHEN req_time IS NULL OR NOT isfinite(req_time) THEN 'bad_time'
         WHEN query_text IS NULL THEN 'no_query'
         WHEN user_id IS NULL THEN 'no_user'
         WHEN results IS NULL
           OR len([e FOR e IN results IF e.clicks IS NOT NULL AND e.url IS NULL]) > 0
           THEN 'bad_results'
         ELSE 'valid' END"""

TOTAL_CLICKS = "coalesce(list_sum([len(e.clicks) FOR e IN results]), 0)::BIGINT"
DAY_START = "(floor(req_time / 86400) * 86400)::BIGINT"

REQUESTS_CTE = f"""
checked AS (SELECT *, {REQUEST_STATUS} AS status FROM search_log),
requests AS (SELECT * EXCLUDE (status) FROM checked WHERE status = 'valid'),
current_requests AS (SELECT * FROM requests WHERE req_time >= {CUTOFF})"""

# Alternative to REQUESTS_CTE that builds ``checked`` and ``requests`` from the raw log lines.
REQUESTS_FROM_LINES_CTE = f"""
objects AS (
    SELECT *, CASE WHEN json_valid(raw_line)
                   THEN CASE WHEN json_type(raw_line) = 'OBJECT' THEN raw_line END END AS j
    FROM log_lines),
fields AS (
    SELECT *, try_cast(j ->> 'time' AS DOUBLE) AS req_time, j ->> 'query' AS query_text,
           j ->> '$.user.id' AS user_id,
           try_cast(regexp_extract(j ->> '$.user.created', '^-?[0-9]+$') AS BIGINT) AS created,
           CASE WHEN json_type(j, '$.result') = 'ARRAY'
                THEN from_json(j -> 'result', '[{{"url": "VARCHAR", "clicks": ["JSON"]}}]')
           END AS results,
           j ->> 'ip' AS ip, j ->> 'ua' AS ua, j ->> 'rss' AS rss, j ->> 'limit' AS page_limit,
           try_cast(regexp_extract(j ->> 'js_events', '^-?[0-9]+$') AS BIGINT) AS js_events
    FROM objects),
checked AS (SELECT *, if(j IS NULL, 'unparsable', {REQUEST_STATUS}) AS status FROM fields),
requests AS (SELECT * FROM checked WHERE status = 'valid')"""

OBSERVATIONS_CTE = """
observations AS (
    SELECT query_text, entry.url AS url, user_id, req_time, len(entry.clicks) AS n_clicks, request
    FROM (SELECT *, unnest(results) AS entry, requests AS request FROM requests)
    WHERE len(entry.clicks) > 0
    UNION ALL
    SELECT query_text, NULL, user_id, req_time, 1, requests FROM requests
    WHERE len([e FOR e IN results IF e.clicks IS NOT NULL]) = 0)"""

BINS_CTE = f"""
bins AS (
    SELECT query_text AS subject, query_text, url,
           sum(if(req_time < {CUTOFF}, n_clicks, 0))::BIGINT AS h,
           sum(if(req_time >= {CUTOFF}, n_clicks, 0))::BIGINT AS c,
           count(DISTINCT user_id) FILTER (req_time >= {CUTOFF}) AS n_users
    FROM observations GROUP BY ALL)"""

# Computes divergence scores for any ``bins`` table with one histogram per ``subject``.
SCORES_CTE = """
totals AS (
    SELECT *, (sum(h) OVER w)::BIGINT AS hist_total, (sum(c) OVER w)::BIGINT AS cur_total,
           count(*) OVER w AS n_bins, count(*) FILTER (h = 0) OVER w AS n_new
    FROM bins WINDOW w AS (PARTITION BY subject)),
shares AS (
    SELECT *, c / cur_total AS p,
           CASE WHEN hist_total = 0 THEN 1 / n_bins WHEN h = 0 THEN 1e-3
                ELSE h / (hist_total * (1 + 1e-3 * n_new)) END AS q
    FROM totals WHERE cur_total > 0),
scored AS (
    SELECT *, ln(cur_total / (1 + hist_total))
              + sum(CASE WHEN p > q THEN p * ln(p / q) ELSE 0 END) OVER (PARTITION BY subject)
              AS kld
    FROM shares),
pairs AS (SELECT * FROM scored WHERE kld > 0.05 AND n_users > 100 AND (p > q OR c > h))"""

DETECTION_CTE = f"""{OBSERVATIONS_CTE}, {BINS_CTE}, {SCORES_CTE},
pair_clicks AS (
    SELECT o.* FROM observations o
    JOIN pairs p ON o.query_text = p.query_text AND o.url IS NOT DISTINCT FROM p.url
    WHERE req_time >= {CUTOFF}),
members AS (SELECT DISTINCT query_text, url, user_id FROM pair_clicks)"""

LISTED_CTE = """
listed AS (
    SELECT DISTINCT query_text, url, user_id FROM watchlist
    WHERE user_id IS NOT NULL AND query_text IS NOT NULL)"""

IS_LISTED = "user_id IN (SELECT user_id FROM listed)"

# CELLS_CTE and USER_STATS_CTE both require a ``members`` table. The struct ``g`` is the group key.
CELLS_CTE = f"""
submitted AS (
    SELECT user_id, query_text, count(*) AS submits FROM requests
    WHERE folder = 'current' AND req_time >= {CUTOFF} AND user_id IN (SELECT user_id FROM members)
    GROUP BY ALL),
cells AS (
    SELECT {{query_text: m.query_text, url: m.url}} AS g, user_id,
           s.query_text AS cell_query, submits
    FROM members m JOIN submitted s USING (user_id))"""

USER_STATS_CTE = """
stats AS (
    SELECT user_id, count(*) AS n_requests, avg((js_events = 0)::INT) AS no_js_rate,
           avg((rss IS NOT NULL)::INT) AS rss_rate, avg((page_limit <> '10')::INT) AS limit_rate,
           list_sort(list_distinct(list(query_text))) AS queries,
           list_sort(list_distinct(list(coalesce(ua, '')))) AS uas,
           list_sort(list_distinct(list(ip))) AS ips,
           last(created ORDER BY req_time, created) FILTER (created IS NOT NULL) AS signed_up,
           greatest(max(req_time), 0) - signed_up AS tspan
    FROM requests WHERE folder = 'current' AND user_id IN (SELECT user_id FROM members)
    GROUP BY user_id)"""

GROUPS_CTE = """
group_users AS (
    SELECT g, user_id, count(*) AS n_queries, sum(submits)::BIGINT AS submits
    FROM cells GROUP BY ALL),
summaries AS (
    SELECT g, count(*) AS n_users, sum(n_queries)::BIGINT AS n_cells,
           sum(submits)::BIGINT AS traffic,
           (SELECT count(DISTINCT cell_query) FROM cells WHERE cells.g = u.g) AS n_distinct_queries,
           sum(if(n_queries = 1, submits, 0)) / sum(submits) AS focusness
    FROM group_users u GROUP BY g)"""

# Power iteration; requires WITH RECURSIVE. The estimate never exceeds the true variance. Above a
# variance of 0.6, each step cuts the error by a third, so correlated groups converge in 90 steps.
CORRELATED_BOTS_CTE = """
eligible_cells AS MATERIALIZED (
    SELECT cells.* FROM cells JOIN summaries USING (g)
    WHERE focusness <= 0.9 AND n_users >= 3 AND n_distinct_queries >= 3),
iterates(step, g, cell_query, loading, eigenvalue) AS (
    SELECT DISTINCT 0, g, cell_query, 1e0, 0e0 FROM eligible_cells
    UNION ALL
    SELECT step + 1, g, cell_query, x / norm, norm
    FROM (SELECT step, g, cell_query, sum(t) AS x,
                 sqrt(sum(sum(t) ** 2) OVER (PARTITION BY g)) AS norm
          FROM (SELECT step, g, user_id, sum(loading) AS t
                FROM iterates JOIN eligible_cells USING (g, cell_query)
                WHERE step < 90 GROUP BY ALL)
          JOIN eligible_cells USING (g, user_id) GROUP BY step, g, cell_query)),
loadings AS (
    SELECT g, cell_query, loading, eigenvalue FROM iterates JOIN summaries USING (g)
    WHERE step = 90 AND round(eigenvalue / n_cells, 9) > 0.6),
correlated AS (
    SELECT summaries.*, eigenvalue / n_cells AS variance,
           least(n_users, floor(n_users * sqrt(variance) + 1e-9))::BIGINT AS k
    FROM summaries
    JOIN (SELECT g, max(eigenvalue) AS eigenvalue FROM loadings GROUP BY g) USING (g)),
distances AS (
    SELECT g, user_id, count(*) AS n_queries, sum(submits)::BIGINT AS total_submits,
           abs(count(*) - sum(loading) ** 2) AS distance,
           abs(sum(submits) - sum(submits * loading ** 2) ** 2) AS gap
    FROM cells JOIN loadings USING (g, cell_query) GROUP BY ALL),
ranked AS (
    SELECT distances.*, k,
           row_number() OVER (PARTITION BY g ORDER BY round(distance, 9), user_id) AS nearness_rank,
           row_number() OVER (PARTITION BY g ORDER BY round(gap, 6) DESC, user_id) AS gap_rank
    FROM distances JOIN correlated USING (g)),
chosen AS (SELECT g, user_id FROM ranked WHERE nearness_rank <= k)"""

BOTS_CTE = f"""{DETECTION_CTE}, {CELLS_CTE}, {GROUPS_CTE}, {CORRELATED_BOTS_CTE},
bots AS (
    SELECT g, user_id, 'focused' AS rule FROM group_users JOIN summaries USING (g)
    WHERE focusness > 0.9
    UNION ALL
    SELECT g, user_id, 'correlated' FROM chosen)"""

# Requires the ``bots`` and ``stats`` tables.
EVIDENCE_CTE = """
bot_stats AS (SELECT * FROM bots LEFT JOIN stats USING (user_id)),
shared_ips AS (
    SELECT g, ip, count(*) AS n FROM (SELECT g, unnest(ips) AS ip FROM bot_stats) GROUP BY ALL),
shared_uas AS (
    SELECT g, ua, count(*) AS n FROM (SELECT g, unnest(uas) AS ua FROM bot_stats) GROUP BY ALL),
evidence AS (
    SELECT g, count(*) AS n_bots,
           100 * (SELECT coalesce(max(n), 0) FROM shared_ips s WHERE s.g = b.g) / count(*)
               AS shared_ip_pct,
           100 * (SELECT coalesce(max(n), 0) FROM shared_uas s WHERE s.g = b.g) / count(*)
               AS shared_ua_pct,
           100 * avg(no_js_rate) AS no_js_pct, 100 * avg(rss_rate) AS rss_pct,
           100 * avg(limit_rate) AS limit_pct
    FROM bot_stats b GROUP BY g)"""

PERCENTAGE_COLUMNS = "shared_ip_pct, shared_ua_pct, no_js_pct, rss_pct, limit_pct"
