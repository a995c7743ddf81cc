-- First and last merged-history date and entry count for every record.
WITH entries AS (
    SELECT record_id, provider, entry_pos,
           CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(y AS DOUBLE) END AS p
    FROM price_points
), merged AS (
    SELECT record_id, d FROM entries
    WHERE d IS NOT NULL AND d <= DATE '2025-11-01' AND p > 0
    GROUP BY record_id, d
)
SELECT r.record_id, min(m.d) AS first_date, max(m.d) AS last_date, count(m.d) AS entry_count
FROM raw_records r LEFT JOIN merged m USING (record_id)
GROUP BY r.record_id
