-- One price per (record, date): valid entries only; PlatPrices beats GGDeals, then the highest entry_pos.
WITH entries AS (
    SELECT record_id, provider, entry_pos,
           CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(y AS DOUBLE) END AS p
    FROM price_points
)
SELECT record_id, d AS date,
       arg_max(p, (CASE WHEN provider = 'PlatPrices' THEN 1 ELSE 0 END) * 1000000000 + entry_pos) AS price
FROM entries
WHERE d IS NOT NULL AND d <= DATE '2025-11-01' AND p > 0
GROUP BY record_id, d
