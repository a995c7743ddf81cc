-- 1 when the store notices list in-game purchases, the deals site counts in-game currencies, or a rating descriptor names them.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(ps_store) LIKE '{%' AND json_valid(ps_store) THEN ps_store::JSON END AS ps,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg
    FROM raw_records
), vals AS (
    SELECT record_id,
           CASE WHEN json_type(ps, '$.Notices[0]') = 'ARRAY'
                THEN list_filter(CAST(json_extract(ps, '$.Notices[0]') AS VARCHAR[]), lambda x: x IS NOT NULL) END AS notices,
           json_type(gg, '$.InGameCurrencyCount') AS t_cur, json_extract_string(gg, '$.InGameCurrencyCount') AS s_cur,
           CASE WHEN json_type(gg, '$.RatingESRBDesc') = 'ARRAY' THEN CAST(json_extract(gg, '$.RatingESRBDesc') AS VARCHAR[]) END AS esrb_desc,
           CASE WHEN json_type(gg, '$.RatingPEGIDesc') = 'ARRAY' THEN CAST(json_extract(gg, '$.RatingPEGIDesc') AS VARCHAR[]) END AS pegi_desc
    FROM src
)
SELECT record_id,
       CASE WHEN coalesce(list_contains(notices, 'Achats intra-jeu'), false)
              OR coalesce(CASE WHEN t_cur IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_cur AS DOUBLE)
                               WHEN t_cur = 'VARCHAR' AND regexp_full_match(s_cur, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                               THEN TRY_CAST(s_cur AS DOUBLE) END > 0, false)
              OR coalesce(list_contains(esrb_desc, 'In-Game Purchases'), false)
              OR coalesce(list_contains(pegi_desc, 'In-Game Purchases'), false)
            THEN 1 ELSE 0 END AS has_microtransactions
FROM vals
