"""DuckDB statements of the results of :mod:`clicksieve.queries.accounts`."""

from clicksieve.queries.shared_sql import IS_LISTED, LISTED_CTE, REQUESTS_CTE

_VISITS_CTE = f"""{REQUESTS_CTE}, {LISTED_CTE},
visits AS (SELECT *, {IS_LISTED} AS is_listed FROM requests WHERE ip IS NOT NULL)"""

SHARED_IP_ASSOCIATES = f"""
WITH {_VISITS_CTE},
gaps AS (
    SELECT user_id, ip, (SELECT min(abs(l.req_time - v.req_time)) FROM visits l
                         WHERE l.is_listed AND l.ip = v.ip) AS gap
    FROM visits v WHERE NOT is_listed)
SELECT user_id, count(*) AS n_requests, count(*) FILTER (gap <= 600) AS n_close,
       count(DISTINCT ip) FILTER (gap <= 600) AS n_ips, min(gap) AS min_gap
FROM gaps GROUP BY user_id HAVING n_close > 0"""

SHARED_DEVICE_CLUSTERS = f"""
WITH RECURSIVE {_VISITS_CTE},
usage AS MATERIALIZED (
    SELECT DISTINCT user_id, is_listed, {{ip: ip, ua: coalesce(ua, '')}} AS device FROM visits),
smallest(user_id, cluster_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM usage
    UNION ALL
    SELECT u.user_id, min(offer)
    FROM (SELECT device, min(cluster_id) AS offer FROM smallest JOIN usage USING (user_id)
          GROUP BY device)
    JOIN usage u USING (device) JOIN recurring.smallest known ON known.user_id = u.user_id
    WHERE offer < known.cluster_id GROUP BY u.user_id),
clusters AS (
    SELECT cluster_id, count(DISTINCT user_id) AS n_users, count(DISTINCT device) AS n_devices,
           count(DISTINCT user_id) FILTER (is_listed) AS n_listed
    FROM smallest JOIN usage USING (user_id) GROUP BY cluster_id)
SELECT user_id, clusters.* FROM smallest JOIN clusters USING (cluster_id) WHERE n_users > 1"""

PROPAGATE_SUSPICION = f"""
WITH RECURSIVE {_VISITS_CTE},
edges AS MATERIALIZED (SELECT DISTINCT user_id, ip, is_listed FROM visits),
scores(step, user_id, score) AS (
    SELECT DISTINCT 0, user_id, is_listed::DOUBLE FROM edges
    UNION ALL
    SELECT step + 1, user_id, 0.15 * is_listed::DOUBLE + 0.85 * avg(mean)
    FROM (SELECT step, ip, avg(score) AS mean FROM scores JOIN edges USING (user_id)
          WHERE step < 10 GROUP BY ALL)
    JOIN edges USING (ip) GROUP BY step, user_id, is_listed)
SELECT user_id, is_listed AS listed, count(*) AS n_ips, score
FROM scores JOIN edges USING (user_id) WHERE step = 10 GROUP BY ALL"""

REQUEST_TIMING_REGULARITY = f"""
WITH {REQUESTS_CTE},
gaps AS (
    SELECT user_id, req_time - lag(req_time) OVER (PARTITION BY user_id ORDER BY req_time) AS gap
    FROM (SELECT DISTINCT user_id, req_time FROM requests)),
centred AS (SELECT *, median(gap) OVER (PARTITION BY user_id) AS median_gap FROM gaps)
SELECT user_id, count(*) AS n_times, avg(gap) AS mean_gap, median_gap,
       count(*) FILTER (abs(gap - median_gap) <= 1) / count(gap) AS steady_share,
       steady_share >= 0.8 AS regular
FROM centred GROUP BY user_id, median_gap HAVING n_times >= 10"""

LOCKSTEP_USER_PAIRS = f"""
WITH {REQUESTS_CTE},
slots AS (SELECT DISTINCT user_id, query_text, floor(req_time)::BIGINT AS moment FROM requests)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_slots,
       count(DISTINCT query_text) AS n_queries, min(moment) AS first_second,
       max(moment) AS last_second
FROM slots a JOIN slots b USING (query_text, moment) WHERE a.user_id < b.user_id
GROUP BY user_a, user_b HAVING n_queries >= 3"""

DENSE_USER_QUERY_CORE = f"""
WITH RECURSIVE {REQUESTS_CTE},
edges AS MATERIALIZED (SELECT DISTINCT user_id, query_text FROM current_requests),
peeled(user_id, query_text, stable) AS (
    SELECT *, false FROM edges
    UNION ALL
    SELECT user_id, query_text, bool_and(stays) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 3
                    AND count(*) OVER (PARTITION BY query_text) >= 20 AS stays
          FROM peeled WHERE NOT stable)
    QUALIFY stays)
SELECT user_id, count(*) AS core_queries,
       (SELECT count(*) FROM edges WHERE edges.user_id = peeled.user_id) AS all_queries
FROM peeled WHERE stable GROUP BY user_id"""

FREQUENT_QUERY_SETS = f"""
WITH RECURSIVE {REQUESTS_CTE},
baskets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY query_text) AS audience
    FROM (SELECT DISTINCT user_id, query_text FROM current_requests) QUALIFY audience > 100),
held(user_id, queries, widest) AS (
    SELECT user_id, [query_text], audience FROM baskets
    UNION ALL
    SELECT user_id, list_append(queries, query_text), greatest(widest, audience)
    FROM held JOIN baskets USING (user_id) WHERE len(queries) < 4 AND query_text > queries[-1]
    QUALIFY count(*) OVER (PARTITION BY queries, query_text) > 100)
SELECT queries, len(queries)::INT AS set_size, count(*) AS n_users, count(*) / widest AS cohesion
FROM held WHERE len(queries) > 1 GROUP BY queries, widest"""

# Every qualifying pair. The query returns one of them for each user.
LOOKALIKE_PAIRS = f"""
WITH {REQUESTS_CTE}, {LISTED_CTE},
sent AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size, {IS_LISTED} AS is_listed
    FROM (SELECT DISTINCT user_id, query_text FROM current_requests) QUALIFY size >= 3)
SELECT u.user_id, l.user_id AS listed_user, count(*) / (u.size + l.size - count(*)) AS jaccard
FROM sent u JOIN sent l USING (query_text) WHERE l.is_listed AND NOT u.is_listed
GROUP BY u.user_id, l.user_id, u.size, l.size HAVING jaccard >= 0.6"""
