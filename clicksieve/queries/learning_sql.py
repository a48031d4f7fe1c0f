"""DuckDB reference SQL for the queries in :mod:`clicksieve.queries.learning`."""

from clicksieve.queries.shared_sql import CUTOFF, REQUESTS_CTE

LEARN_CLICK_MODEL = f"""
WITH RECURSIVE {REQUESTS_CTE},
impressions AS MATERIALIZED (
    SELECT query_text, entry.url AS url, least(place, 10) AS pos,
           req_time >= {CUTOFF} AS is_current, coalesce(len(entry.clicks) > 0, false) AS clicked
    FROM (SELECT *, unnest(results) AS entry, generate_subscripts(results, 1) AS place
          FROM requests)
    WHERE entry.url IS NOT NULL),
fits(step, query_text, url, pos, clicked, a, e) AS (
    SELECT 0, query_text, url, pos, clicked, 5e-1, 5e-1 FROM impressions WHERE NOT is_current
    UNION ALL
    SELECT step + 1, query_text, url, pos, clicked,
           (1 + sum(if(clicked, 1, a * (1 - e) / (1 - a * e))) OVER result)
               / (2 + count(*) OVER result),
           (1 + sum(if(clicked, 1, e * (1 - a) / (1 - a * e))) OVER slot)
               / (2 + count(*) OVER slot)
    FROM fits WHERE step < 10
    WINDOW result AS (PARTITION BY query_text, url), slot AS (PARTITION BY pos)),
appeals AS (SELECT query_text, url, max(a) AS a FROM fits WHERE step = 10 GROUP BY ALL),
examination AS (SELECT pos, max(e) AS e FROM fits WHERE step = 10 GROUP BY ALL)
SELECT query_text, url, coalesce(a, 0.5) AS appeal, count(*) AS n_shown,
       count(*) FILTER (clicked) AS n_clicked,
       sum(coalesce(a, 0.5) * coalesce(e, 0.5)) AS expected_clicks
FROM impressions LEFT JOIN appeals USING (query_text, url) LEFT JOIN examination USING (pos)
WHERE is_current GROUP BY query_text, url, a"""
