"""DuckDB reference SQL for the queries in :mod:`clicksieve.queries.campaigns`."""

from clicksieve.queries.shared_sql import (
    CUTOFF,
    DETECTION_CTE,
    LISTED_CTE,
    REQUESTS_CTE,
)

_IS_SUSPECT = "user_id IN (SELECT user_id FROM members)"

_OVERLAPS_CTE = """
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY query_text, url NULLS FIRST) AS id,
           count(*) OVER (PARTITION BY query_text, url) AS size
    FROM members),
shared AS (
    SELECT a.id AS id_a, b.id AS id_b, a.query_text AS query_a, a.url AS url_a,
           b.query_text AS query_b, b.url AS url_b, a.size AS users_a, b.size AS users_b,
           count(*) AS n_shared
    FROM numbered a JOIN numbered b USING (user_id) GROUP BY ALL)"""

GROUP_OVERLAP = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE}, {_OVERLAPS_CTE}
SELECT * EXCLUDE (id_a, id_b), n_shared / (users_a + users_b - n_shared) AS jaccard,
       n_shared / least(users_a, users_b) AS containment
FROM shared WHERE id_a < id_b"""

BOTNET_COMPONENTS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {DETECTION_CTE}, {_OVERLAPS_CTE},
links AS MATERIALIZED (
    SELECT id_a, id_b FROM shared WHERE 10 * n_shared >= least(users_a, users_b)),
reach(id, other) AS (FROM links UNION SELECT id, id_b FROM reach JOIN links ON other = id_a),
rooted AS (FROM numbered JOIN (SELECT id, min(other) AS root FROM reach GROUP BY id) USING (id))
SELECT DISTINCT query_text, url, first_value(query_text) OVER (w ORDER BY id) AS root_query,
       first_value(url) OVER (w ORDER BY id) AS root_url, count(DISTINCT id) OVER w AS n_groups,
       count(DISTINCT user_id) OVER w AS n_users
FROM rooted WINDOW w AS (PARTITION BY root)"""

MATCH_GROUPS_TO_WATCHLIST = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE}, {LISTED_CTE},
found AS (
    SELECT *, count(*) OVER w AS n_users, count(*) FILTER (is_known) OVER w AS n_known
    FROM (SELECT *, user_id IN (SELECT user_id FROM listed) AS is_known FROM members)
    WINDOW w AS (PARTITION BY query_text, url)),
known AS (
    SELECT user_id, query_text AS match_query, url AS match_url,
           count(*) OVER (PARTITION BY query_text, url) AS size
    FROM listed)
SELECT query_text, url, n_users, n_known, match_query, match_url, count(size) AS n_shared,
       coalesce(n_shared / (n_users + size - n_shared), 0) AS jaccard
FROM found LEFT JOIN known USING (user_id)
GROUP BY query_text, url, n_users, n_known, match_query, match_url, size
QUALIFY row_number() OVER (
    PARTITION BY query_text, url ORDER BY jaccard DESC, match_query, match_url NULLS FIRST) = 1"""

PROMOTED_HOSTS = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE},
hosts AS (
    SELECT DISTINCT url, translate(
        regexp_extract(if(contains(url, '://'), substr(url, strpos(url, '://') + 3), url),
                       '^[^/:?#]*'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM observations),
host_clicks AS (
    SELECT host, sum(n_clicks)::BIGINT AS all_clicks FROM observations JOIN hosts USING (url)
    WHERE req_time >= {CUTOFF} GROUP BY host)
SELECT host, count(DISTINCT (query_text, url)) AS n_pairs, count(DISTINCT url) AS n_urls,
       count(DISTINCT user_id) AS n_suspects, sum(n_clicks)::BIGINT AS suspicious_clicks,
       all_clicks, suspicious_clicks / all_clicks AS suspicious_share
FROM pair_clicks JOIN hosts USING (url) JOIN host_clicks USING (host) GROUP BY host, all_clicks"""

QUERY_RANKING_WITHOUT_SUSPECTS = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE},
counts AS (
    SELECT query_text, count(*) AS n_requests, count(*) FILTER (NOT {_IS_SUSPECT}) AS clean_requests
    FROM current_requests GROUP BY query_text)
SELECT *, row_number() OVER (ORDER BY n_requests DESC, query_text) AS raw_rank,
       if(clean_requests > 0, row_number() OVER (ORDER BY clean_requests DESC, query_text), NULL)
           AS clean_rank
FROM counts QUALIFY raw_rank <= 100 OR clean_rank <= 100"""

NETWORK_CONCENTRATION = rf"""
WITH {REQUESTS_CTE}, {DETECTION_CTE},
located AS (
    SELECT *, {_IS_SUSPECT} AS suspect,
           if(regexp_full_match(ip, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}'),
              regexp_replace(ip, '[0-9]+$', '0/24'), ip) AS network
    FROM current_requests WHERE ip IS NOT NULL)
SELECT network, count(DISTINCT ip) AS n_ips, count(DISTINCT user_id) AS n_users,
       count(*) AS n_requests, count(DISTINCT user_id) FILTER (suspect) AS n_suspects,
       count(*) FILTER (suspect) AS suspect_requests, n_suspects / n_users AS suspect_share
FROM located GROUP BY network HAVING n_suspects > 0"""

GROUP_ACTIVITY_PEAKS = f"""
WITH {REQUESTS_CTE}, {DETECTION_CTE},
moments AS (SELECT query_text, url, req_time, sum(n_clicks) AS n FROM pair_clicks GROUP BY ALL),
spans AS (
    SELECT a.*, sum(b.n)::BIGINT AS in_window FROM moments a
    JOIN moments b ON a.query_text = b.query_text AND a.url IS NOT DISTINCT FROM b.url
     AND b.req_time >= a.req_time AND b.req_time < a.req_time + 600
    GROUP BY ALL)
SELECT query_text, url, min(req_time) AS first_time, max(req_time) AS last_time,
       sum(n)::BIGINT AS n_clicks, count(DISTINCT floor(req_time / 3600)) AS active_hours,
       first(req_time ORDER BY in_window DESC, req_time) AS peak_start,
       max(in_window) AS peak_clicks
FROM spans GROUP BY query_text, url"""
