"""DuckDB reference SQL for the queries in :mod:`clicksieve.queries.logs`."""

from clicksieve.queries.shared_sql import (
    CUTOFF,
    DAY_START,
    REQUESTS_CTE,
    REQUESTS_FROM_LINES_CTE,
)

INGEST_SEARCH_LOGS = f"""
WITH {REQUESTS_FROM_LINES_CTE}
SELECT folder, req_time, query_text, user_id, created,
       [{{url: e.url, n_clicks: len(e.clicks)::INT}} FOR e IN results] AS results,
       ip, ua, rss, page_limit, js_events
FROM requests"""

QUARANTINE_LOG_LINES = f"""
WITH {REQUESTS_FROM_LINES_CTE}
SELECT line_id, folder, file_name, status AS reason, raw_line
FROM checked WHERE status <> 'valid'"""

VALIDATE_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT folder, status, count(*) AS n_requests, count(DISTINCT user_id) AS n_users
FROM checked GROUP BY ALL"""

AUDIT_LOG_DELIVERY = f"""
WITH {REQUESTS_CTE},
delays AS (
    SELECT *, CASE WHEN status = 'valid' THEN epoch(arrived) - req_time END AS delay FROM checked)
SELECT folder, make_timestamp(epoch_us(arrived))::DATE AS arrival_day, count(*) AS n_rows,
       count(*) FILTER (status <> 'valid') AS n_invalid,
       count(*) FILTER (delay > 10800) AS n_late, count(*) FILTER (delay < 0) AS n_ahead,
       count(*) FILTER (status = 'valid' AND (folder = 'history') = (req_time >= {CUTOFF}))
           AS n_misfiled,
       max(delay) AS max_delay
FROM delays GROUP BY ALL"""

COMPACT_SEARCH_LOG = f"""
WITH {REQUESTS_CTE}
SELECT user_id, query_text, req_time, ip, len(results)::INT AS n_results, {DAY_START} AS day_start,
       if(req_time >= {CUTOFF}, 'current', 'history') AS period,
       min(arrived) AS first_arrived, count(*) AS n_copies
FROM requests
GROUP BY query_text, req_time, user_id, created, results, ip, ua, rss, page_limit, js_events"""
