-- PEGI age and ESRB label from the deals site, gaps filled from the tracker's rating code via the code table.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg
    FROM raw_records
), vals AS (
    SELECT record_id,
           json_type(gg, '$.RatingPEGI') AS t_pegi, json_extract_string(gg, '$.RatingPEGI') AS s_pegi,
           json_extract_string(gg, '$.RatingESRB') AS esrb,
           json_extract_string(pp, '$.Rating') AS code
    FROM src
)
SELECT v.record_id,
       coalesce(CASE WHEN t_pegi IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_pegi AS BIGINT)
                     WHEN t_pegi = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s_pegi AS DOUBLE)) AS BIGINT)
                     WHEN t_pegi = 'VARCHAR' AND regexp_full_match(s_pegi, '[+-]?[0-9]+') THEN TRY_CAST(s_pegi AS BIGINT) END,
                CAST(c.pegi AS BIGINT)) AS pegi_rating,
       coalesce(v.esrb, c.esrb) AS esrb_rating
FROM vals AS v
LEFT JOIN rating_codes AS c ON c.code = v.code
