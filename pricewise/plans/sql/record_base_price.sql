-- Tracker base price with its fallbacks, replaced by the largest deals-site history price when above 90.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp
    FROM raw_records
), gg AS (
    SELECT record_id, max(TRY_CAST(y AS DOUBLE)) AS m
    FROM price_points
    WHERE provider = 'GGDeals' AND regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    GROUP BY record_id
), fields AS (
    SELECT s.record_id, g.m,
           json_type(pp, '$.error') AS t_err, json_extract_string(pp, '$.error') AS s_err,
           replace(json_extract_string(pp, '$.formattedBasePrice'), '€', '') AS txt
    FROM src s LEFT JOIN gg g USING (record_id)
), priced AS (
    SELECT record_id, m,
           CASE WHEN (CASE WHEN t_err IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_err AS BIGINT)
                           WHEN t_err = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s_err AS DOUBLE)) AS BIGINT)
                           WHEN t_err = 'VARCHAR' AND regexp_full_match(s_err, '[+-]?[0-9]+') THEN TRY_CAST(s_err AS BIGINT) END) = 3
                THEN round(m, 2)
                WHEN txt = '' THEN NULL
                WHEN txt IN ('FREE', 'N/A') THEN 0.0
                WHEN txt = 'NOT_FOUND' THEN NULL
                WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND TRY_CAST(txt AS DOUBLE) >= 0
                THEN round(TRY_CAST(txt AS DOUBLE), 2) END AS price
    FROM fields
)
SELECT record_id,
       CASE WHEN price > 90 AND m > 0 THEN m ELSE price END AS base_price,
       coalesce(price > 90 AND m > 0, false) AS repaired
FROM priced
