-- Mean gap in days between consecutive merged-history dates; null with fewer than two entries.
WITH entries AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(y AS DOUBLE) END AS p
    FROM price_points
), dates AS (
    SELECT DISTINCT record_id, d FROM entries WHERE d IS NOT NULL AND d <= DATE '2025-11-01' AND p > 0
), gaps AS (
    SELECT record_id, d - lag(d) OVER (PARTITION BY record_id ORDER BY d) AS gap FROM dates
)
SELECT r.record_id, CAST(avg(g.gap) AS DOUBLE) AS avg_days_between_updates
FROM raw_records r LEFT JOIN gaps g USING (record_id)
GROUP BY r.record_id
