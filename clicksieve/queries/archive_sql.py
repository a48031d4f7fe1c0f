"""DuckDB reference SQL for :mod:`clicksieve.queries.archive`."""

from clicksieve.queries.shared_sql import (
    CORRELATED_BOTS_CTE,
    EVIDENCE_CTE,
    GROUPS_CTE,
    PERCENTAGE_COLUMNS,
)

_LEADING_ID = r"try_cast(regexp_extract(raw_line, '^(-?[0-9]+)\t', 1) AS BIGINT)"
_AFTER_TAB = "substr(raw_line, strpos(raw_line, chr(9)) + 1)"

_CELLS_CTE = """
records AS (
    SELECT line_id, unnest(from_json(if(json_valid(raw_line), raw_line, NULL), '{
        "query": "BIGINT", "url": "BIGINT", "uids": ["BIGINT"], "qhashes": ["BIGINT"],
        "rows": ["BIGINT"], "cols": ["BIGINT"], "data": ["BIGINT"]}'))
    FROM matrix_lines),
sound AS (
    SELECT * FROM records
    WHERE query IS NOT NULL AND url IS NOT NULL
      AND len("rows") = len(data) AND len(cols) = len(data) AND list_min(data) > 0
      AND list_min("rows") >= 0 AND list_max("rows") < len(qhashes)
      AND list_min(cols) >= 0 AND list_max(cols) < len(uids)
      AND len([x FOR x IN flatten([uids, qhashes, "rows", cols, data]) IF x IS NULL]) = 0
    QUALIFY row_number() OVER (PARTITION BY query, url ORDER BY line_id DESC) = 1),
cells AS (
    SELECT g, user_id, cell_query, sum(n)::BIGINT AS submits
    FROM (SELECT {query_id: query, url_id: url} AS g, unnest(data) AS n,
                 unnest(list_select(uids, [i + 1 FOR i IN cols])) AS user_id,
                 unnest(list_select(qhashes, [i + 1 FOR i IN "rows"])) AS cell_query
          FROM sound)
    GROUP BY ALL)"""

_DICTIONARY_CTE = f"""
dictionary AS (
    SELECT id, arg_max(text, line_id) AS query_text, count(*) AS n_lines,
           count(DISTINCT text) AS n_texts
    FROM (SELECT line_id, {_LEADING_ID} AS id, {_AFTER_TAB} AS text FROM dictionary_lines)
    WHERE id IS NOT NULL GROUP BY id)"""

_STATS_CTE = f"""
stat_records AS (
    SELECT user_id, arg_max(j, line_id) AS j
    FROM (SELECT line_id, {_LEADING_ID} AS user_id,
                 if(json_valid({_AFTER_TAB}), {_AFTER_TAB}, NULL) AS j
          FROM user_stat_lines)
    WHERE user_id IS NOT NULL AND json_type(j) = 'OBJECT' GROUP BY user_id),
stats AS (
    SELECT user_id, (j ->> 'js')::DOUBLE AS no_js_rate, (j ->> 'rss')::DOUBLE AS rss_rate,
           (j ->> 'limit')::DOUBLE AS limit_rate,
           list_sort(list_distinct((j -> 'queries')::BIGINT[])) AS queries,
           list_sort(list_distinct((j -> 'ua')::BIGINT[])) AS uas,
           list_sort(list_distinct((j -> 'ip')::BIGINT[])) AS ips,
           (j ->> 'created')::BIGINT AS created, (j ->> 'reqs')::BIGINT AS n_requests,
           (j ->> 'tspan')::DOUBLE AS tspan
    FROM stat_records)"""

_ANALYSIS_CTE = f"RECURSIVE {_CELLS_CTE}, {GROUPS_CTE}, {CORRELATED_BOTS_CTE}"

_TOP_QUERIES_CTE = """
query_totals AS (
    SELECT g, cell_query, sum(if(nearness_rank <= k, submits, 0))::BIGINT AS bot_submits,
           sum(submits)::BIGINT AS group_submits
    FROM cells JOIN ranked USING (g, user_id) GROUP BY ALL),
top_queries AS (
    SELECT g, (row_number() OVER (PARTITION BY g ORDER BY bot_submits DESC, cell_query))::INT
                  AS query_rank,
           cell_query AS cell_query_id, query_text AS cell_query_text, bot_submits, group_submits
    FROM query_totals LEFT JOIN dictionary ON cell_query = id QUALIFY query_rank <= 100)"""

LOAD_GROUP_MATRICES = f"""
WITH {_CELLS_CTE}
SELECT g.query_id, g.url_id, user_id AS uid, cell_query AS cell_query_id, submits FROM cells"""

LOAD_QUERY_DICTIONARY = (
    f"WITH {_DICTIONARY_CTE} SELECT * RENAME (id AS query_id) FROM dictionary"
)

LOAD_USER_STATS = f"WITH {_STATS_CTE} SELECT * RENAME (user_id AS uid) FROM stats"

AUDIT_RUN_FILES = f"""
WITH {_CELLS_CTE}, {_DICTIONARY_CTE}, {_STATS_CTE},
gaps AS (
    SELECT g.query_id, g.url_id, count(DISTINCT user_id) AS n_users,
           count(DISTINCT cell_query) AS n_queries,
           count(DISTINCT user_id) FILTER (user_id NOT IN (SELECT user_id FROM stats))
               AS users_without_stats,
           count(DISTINCT cell_query) FILTER (cell_query NOT IN (SELECT id FROM dictionary))
               AS queries_without_text
    FROM cells GROUP BY g)
SELECT gaps.*, id IS NOT NULL AS has_name,
       has_name AND users_without_stats = 0 AND queries_without_text = 0 AS complete
FROM gaps LEFT JOIN dictionary ON query_id = id"""

MATRIX_MARGINALS = f"""
WITH {_CELLS_CTE}
SELECT g.query_id, g.url_id, user_id AS uid, NULL::BIGINT AS cell_query_id, count(*) AS n_cells,
       sum(submits)::BIGINT AS submits
FROM cells GROUP BY g, user_id
UNION ALL
SELECT g.query_id, g.url_id, NULL, cell_query, count(*), sum(submits)::BIGINT
FROM cells GROUP BY g, cell_query"""

LEADING_COMPONENT_LOADINGS = f"""
WITH {_ANALYSIS_CTE}
SELECT g.query_id, g.url_id, cell_query AS cell_query_id, if(loading < 1e-9, 0, loading) AS loading,
       sqrt(eigenvalue) AS sigma
FROM loadings"""

MEMBER_DISTANCES = f"""
WITH {_ANALYSIS_CTE}
SELECT g.query_id, g.url_id, user_id AS uid, n_queries, total_submits AS submits,
       if(distance < 1e-9, 0, distance) AS distance, nearness_rank, nearness_rank <= k AS selected
FROM ranked"""

DETECT_CORRELATED_BOTS = f"""
WITH {_ANALYSIS_CTE}
SELECT g.query_id, g.url_id, user_id AS uid, focusness, variance, k
FROM chosen JOIN correlated USING (g)"""

SELECT_BOTS_BY_COUNT_GAP = f"""
WITH {_ANALYSIS_CTE}
SELECT g.query_id, g.url_id, user_id AS uid, if(gap < 1e-6, 0, gap) AS gap,
       nearness_rank <= k AS also_nearest
FROM ranked WHERE gap_rank <= k"""

TOP_BOT_QUERIES = f"""
WITH {_ANALYSIS_CTE}, {_DICTIONARY_CTE}, {_TOP_QUERIES_CTE}
SELECT g.query_id, g.url_id, * EXCLUDE (g) FROM top_queries"""

REPORT_FOCUSED_GROUPS = f"""
WITH {_CELLS_CTE}, {GROUPS_CTE}, {_DICTIONARY_CTE}, {_STATS_CTE},
bots AS (SELECT g, user_id FROM group_users JOIN summaries USING (g) WHERE focusness > 0.9),
{EVIDENCE_CTE}
SELECT g.query_id, g.url_id, query_text, n_users, n_distinct_queries AS n_queries, focusness,
       {PERCENTAGE_COLUMNS}
FROM evidence JOIN summaries USING (g) LEFT JOIN dictionary ON g.query_id = id"""

REPORT_CORRELATED_GROUPS = f"""
WITH {_ANALYSIS_CTE}, {_DICTIONARY_CTE}, {_STATS_CTE}, {_TOP_QUERIES_CTE}, bots AS (FROM chosen), {EVIDENCE_CTE},
tops AS (SELECT g, list(cell_query_text ORDER BY query_rank) AS texts FROM top_queries GROUP BY g)
SELECT g.query_id, g.url_id, query_text, n_bots, focusness, texts AS top_queries, {PERCENTAGE_COLUMNS}
FROM evidence JOIN summaries USING (g) JOIN tops USING (g)
LEFT JOIN dictionary ON g.query_id = id"""
