-- Days from release to the first merged-history price at or below each discount depth of the base price.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp,
           CASE WHEN ltrim(ps_store) LIKE '{%' AND json_valid(ps_store) THEN ps_store::JSON END AS ps
    FROM raw_records
), release AS (
    SELECT record_id,
           CASE WHEN json_type(ps, '$.ReleaseDate') IS NOT NULL AND json_type(ps, '$.ReleaseDate') <> 'NULL'
                THEN json_extract_string(ps, '$.ReleaseDate')
                ELSE json_extract_string(pp, '$.ReleaseDate') END AS s
    FROM src
), released AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS r
    FROM release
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
), based AS (
    SELECT record_id, CASE WHEN price > 90 AND m > 0 THEN m ELSE price END AS b
    FROM priced
), entries AS (
    SELECT record_id, provider, entry_pos,
           CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(y AS DOUBLE) END AS p
    FROM price_points
), merged AS (
    SELECT record_id, d,
           arg_max(p, (CASE WHEN provider = 'PlatPrices' THEN 1 ELSE 0 END) * 1000000000 + entry_pos) AS p
    FROM entries
    WHERE d IS NOT NULL AND d <= DATE '2025-11-01' AND p > 0
    GROUP BY record_id, d
), days AS (
    SELECT m.record_id, t, min(m.d - x.r) AS n
    FROM merged m
    JOIN released x USING (record_id)
    JOIN based b USING (record_id)
    CROSS JOIN (VALUES (10), (25), (33), (50), (75)) AS depths(t)
    WHERE m.d >= x.r AND m.p >= 0.1 AND m.p <= b.b * (1 - t / 100)
    GROUP BY m.record_id, t
)
SELECT r.record_id,
       CAST(min(n) FILTER (WHERE t = 10) AS INTEGER) AS days_to_10_percent_discount,
       CAST(min(n) FILTER (WHERE t = 25) AS INTEGER) AS days_to_25_percent_discount,
       CAST(min(n) FILTER (WHERE t = 33) AS INTEGER) AS days_to_33_percent_discount,
       CAST(min(n) FILTER (WHERE t = 50) AS INTEGER) AS days_to_50_percent_discount,
       CAST(min(n) FILTER (WHERE t = 75) AS INTEGER) AS days_to_75_percent_discount
FROM raw_records r LEFT JOIN days d USING (record_id)
GROUP BY r.record_id
