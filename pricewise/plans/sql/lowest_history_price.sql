-- Smallest merged price strictly above 0.5, null when above 4000, for every record.
WITH entries AS (
    SELECT record_id, provider, entry_pos,
           CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(y AS DOUBLE) END AS p
    FROM price_points
), merged AS (
    SELECT record_id, d,
           arg_max(p, (CASE WHEN provider = 'PlatPrices' THEN 1 ELSE 0 END) * 1000000000 + entry_pos) AS price
    FROM entries
    WHERE d IS NOT NULL AND d <= DATE '2025-11-01' AND p > 0
    GROUP BY record_id, d
), low AS (
    SELECT record_id, min(price) FILTER (WHERE price > 0.5) AS m FROM merged GROUP BY record_id
)
SELECT r.record_id, CASE WHEN low.m <= 4000 THEN low.m END AS lowest_price
FROM raw_records r LEFT JOIN low USING (record_id)
