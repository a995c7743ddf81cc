-- PS4, PS5 and DLC flags from the crawl list; PS5 lists take PS4 support from the first provider with an IsPS4 of 0 or 1.
WITH src AS (
    SELECT record_id, request,
           CASE WHEN ltrim(ps_store) LIKE '{%' AND json_valid(ps_store) THEN ps_store::JSON END AS ps,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg
    FROM raw_records
), vals AS (
    SELECT record_id, request, pos, json_type(j, '$.IsPS4') AS t, json_extract_string(j, '$.IsPS4') AS s
    FROM (SELECT record_id, request, 1 AS pos, ps AS j FROM src
          UNION ALL SELECT record_id, request, 2, pp FROM src
          UNION ALL SELECT record_id, request, 3, gg FROM src) AS x
), ints AS (
    SELECT record_id, request, pos,
           CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s AS BIGINT)
                WHEN t = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT)
                WHEN t = 'VARCHAR' AND regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS v
    FROM vals
), hint AS (
    SELECT record_id, any_value(request) AS request, arg_min(v, pos) FILTER (WHERE v IN (0, 1)) AS first_hint
    FROM ints
    GROUP BY record_id
)
SELECT record_id,
       CAST(CASE WHEN request IN ('games_ps5', 'dlcs_ps5') THEN first_hint WHEN request = 'games_ps4' THEN 1 END AS INTEGER) AS is_ps4,
       CAST(CASE WHEN request IN ('games_ps5', 'dlcs_ps5') THEN 1 WHEN request = 'games_ps4' THEN 0 END AS INTEGER) AS is_ps5,
       CAST(CASE WHEN request = 'dlcs_ps5' THEN 1 WHEN request IN ('games_ps5', 'games_ps4') THEN 0 END AS INTEGER) AS is_dlc
FROM hint
