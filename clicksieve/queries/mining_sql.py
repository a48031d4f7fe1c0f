"""DuckDB reference SQL for the queries in :mod:`clicksieve.queries.mining`."""

from clicksieve.queries.shared_sql import (
    CELLS_CTE,
    CUTOFF,
    DETECTION_CTE,
    GROUPS_CTE,
    LISTED_CTE,
    REQUEST_STATUS,
    REQUESTS_CTE,
    REQUESTS_FROM_LINES_CTE,
    USER_STATS_CTE,
)

_WATCHLIST_MEMBERS_CTE = f"{REQUESTS_CTE}, {LISTED_CTE}, members AS (FROM listed)"
_TARGETS_CTE = """
targets AS (
    SELECT user_id,
           list({query_text: query_text, url: url} ORDER BY query_text, url NULLS FIRST) AS targets
    FROM listed GROUP BY user_id)"""

MINE_BOT_GROUPS = f"""
WITH {REQUESTS_FROM_LINES_CTE}, {DETECTION_CTE}, {CELLS_CTE}, {GROUPS_CTE}
SELECT query_text, url, kld, s.n_users, n_distinct_queries AS n_queries, traffic, focusness,
       if(focusness > 0.9, 'focused', 'rest') AS kind
FROM summaries s JOIN pairs p ON g.query_text = p.query_text AND g.url IS NOT DISTINCT FROM p.url"""

EXTRACT_SUSPICIOUS_PAIRS = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE}
SELECT query_text, url, kld, n_users, p - q AS rel_change, c - h AS abs_change, c AS cur_clicks
FROM pairs"""

GROUP_USER_TARGETS = f"""
WITH {LISTED_CTE}, {_TARGETS_CTE}
SELECT user_id, t.targets, len(t.targets) AS n_groups FROM targets t"""

LIST_USER_QUERIES = f"""
WITH {_WATCHLIST_MEMBERS_CTE}, {CELLS_CTE}
SELECT user_id, query_text, submits FROM submitted"""

JOIN_USER_PROFILES = f"""
WITH {_WATCHLIST_MEMBERS_CTE}, {CELLS_CTE}, {_TARGETS_CTE}
SELECT user_id, t.targets,
       list({{query_text: query_text, submits: submits}} ORDER BY query_text) AS queries
FROM targets t JOIN submitted USING (user_id) GROUP BY user_id, t.targets"""

BUILD_GROUP_MATRICES = f"""
WITH {_WATCHLIST_MEMBERS_CTE}, {CELLS_CTE}, {GROUPS_CTE},
lists AS (
    SELECT g, list_sort(list_distinct(list(user_id))) AS user_ids,
           list_sort(list_distinct(list(cell_query))) AS queries,
           list(cells ORDER BY user_id, cell_query) AS entries
    FROM cells GROUP BY g)
SELECT g.query_text, g.url, if(focusness > 0.9, 'focused', 'rest') AS kind, focusness,
       user_ids, queries,
       [list_position(queries, e.cell_query) - 1 FOR e IN entries] AS cell_rows,
       [list_position(user_ids, e.user_id) - 1 FOR e IN entries] AS cell_cols,
       [e.submits FOR e IN entries] AS cell_submits
FROM lists JOIN summaries USING (g)"""

COMPUTE_USER_STATS = f"""
WITH {_WATCHLIST_MEMBERS_CTE}, {USER_STATS_CTE}
SELECT * RENAME (signed_up AS created) FROM stats"""

# Reference SQL for ``purge_cleared_users``. Uses string keys because DuckDB cannot compute the IDs.
GROUPS_WITHOUT_CLEARED_USERS = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE}, {CELLS_CTE},
cleared AS (
    SELECT user_id FROM review_labels WHERE verdict IN ('bot', 'human') GROUP BY user_id
    HAVING first(verdict ORDER BY reviewed_at DESC, verdict) = 'human'),
marked AS (
    SELECT *, user_id NOT IN (FROM cleared) AS stays,
           count(*) OVER (PARTITION BY g, user_id) AS breadth
    FROM cells)
SELECT g.query_text, g.url, count(DISTINCT user_id) FILTER (NOT stays) AS n_removed,
       count(DISTINCT user_id) FILTER (stays) AS n_users,
       count(DISTINCT cell_query) FILTER (stays) AS n_queries,
       (sum(submits) FILTER (stays))::BIGINT AS traffic,
       sum(if(stays AND breadth = 1, submits, 0)) / traffic AS focusness,
       if(focusness > 0.9, 'focused', 'rest') AS kind
FROM marked GROUP BY g HAVING n_users > 0"""


def _build_matrix_users_sql(cutoff: int, end_time: str) -> str:
    """Build SQL for each matrix's kind and users, deriving ``folder`` from ``cutoff`` alone."""
    mining_ctes = f"{DETECTION_CTE}, {CELLS_CTE}, {GROUPS_CTE}".replace(
        str(CUTOFF), str(cutoff)
    )
    return f"""
    WITH requests AS (
        SELECT * REPLACE (if(req_time >= {cutoff}, 'current', 'history') AS folder)
        FROM search_log WHERE {REQUEST_STATUS} = 'valid' AND req_time < {end_time}), {mining_ctes}
    SELECT g, user_id, if(focusness > 0.9, 'focused', 'rest') AS kind
    FROM group_users JOIN summaries USING (g)"""


# Reference SQL for ``roll_mining_period``. Also uses string keys in place of IDs.
GROUPS_OF_TWO_PERIODS = f"""
WITH earlier AS ({_build_matrix_users_sql(CUTOFF, "1412373600")}),
later AS ({_build_matrix_users_sql(1412373600, "'infinity'")})
SELECT g.query_text, g.url,
       CASE WHEN count(l.kind) = 0 THEN 'ended' WHEN count(e.kind) = 0 THEN 'new'
            ELSE 'continuing' END AS status,
       max(e.kind) AS old_kind, max(l.kind) AS new_kind,
       count(e.kind) AS old_users, count(l.kind) AS new_users,
       count(e.kind || l.kind) AS n_stayed,
       count(*) FILTER (e.kind IS NULL AND user_id IN (SELECT user_id FROM earlier)) AS n_moved
FROM earlier e FULL JOIN later l USING (g, user_id) GROUP BY 1, 2"""
