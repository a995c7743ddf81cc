-- Feed completeness and zero or negative prices over every raw entry of each record.
WITH e AS (
    SELECT record_id, x, y,
           CASE WHEN regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(y AS DOUBLE) END AS p
    FROM price_points
), per AS (
    SELECT record_id,
           bool_or(coalesce(p = 0, false)) AS z,
           bool_or(coalesce(p < 0, false)) AS neg,
           bool_and(x IS NOT NULL AND y IS NOT NULL AND NOT coalesce(p < 0, false)) AS ok
    FROM e GROUP BY record_id
)
SELECT r.record_id, coalesce(per.ok, false) AS has_valid_data, coalesce(per.z, false) AS has_zero_prices,
       coalesce(per.neg, false) AS has_negative_prices
FROM raw_records r LEFT JOIN per USING (record_id)
