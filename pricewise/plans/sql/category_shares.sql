-- Records and share of all records per crawl list and per PEGI age, nulls as their own group.
WITH per AS (
    SELECT r.record_id, r.request, a.pegi_rating
    FROM raw_records AS r
    LEFT JOIN /*sql:record_age_ratings*/ AS a USING (record_id)
), total AS (
    SELECT count(*) AS n FROM per
)
SELECT 'request' AS dimension, CAST(request AS VARCHAR) AS value, count(*) AS count,
       count(*) / any_value(total.n) AS share
FROM per, total GROUP BY request
UNION ALL
SELECT 'pegi_rating', CAST(pegi_rating AS VARCHAR), count(*), count(*) / any_value(total.n)
FROM per, total GROUP BY pegi_rating
