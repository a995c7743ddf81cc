-- Indie, PS5 Pro, PlayStation-exclusive, microtransaction and remaster flags.
-- is_indie: the deals site's IsIndie of 1 or 0; null for empty text or another integer; 0 when missing or unreadable.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(ps_store) LIKE '{%' AND json_valid(ps_store) THEN ps_store::JSON END AS ps,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg
    FROM raw_records
), vals AS (
    SELECT record_id,
           CASE WHEN json_type(ps, '$.Notices[0]') = 'ARRAY'
                THEN list_filter(CAST(json_extract(ps, '$.Notices[0]') AS VARCHAR[]), lambda x: x IS NOT NULL) END AS notices,
           json_type(gg, '$.IsIndie') AS t_indie, json_extract_string(gg, '$.IsIndie') AS s_indie,
           CASE WHEN json_type(gg, '$.InfosVR') = 'ARRAY' THEN CAST(json_extract(gg, '$.InfosVR') AS VARCHAR[])
                WHEN json_type(gg, '$.InfosVR') NOT IN ('NULL') THEN [json_extract_string(gg, '$.InfosVR')] END AS infos,
           json_extract_string(gg, '$.Tags') AS tags
    FROM src
), typed AS (
    SELECT *,
           CASE WHEN t_indie IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_indie AS BIGINT)
                WHEN t_indie = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s_indie AS DOUBLE)) AS BIGINT)
                WHEN t_indie = 'VARCHAR' AND regexp_full_match(s_indie, '[+-]?[0-9]+') THEN TRY_CAST(s_indie AS BIGINT) END AS indie
    FROM vals
)
SELECT t.record_id,
       CAST(CASE WHEN indie = 1 THEN 1 WHEN indie = 0 THEN 0
                 WHEN t_indie = 'VARCHAR' AND s_indie = '' THEN NULL
                 WHEN indie IS NOT NULL THEN NULL ELSE 0 END AS INTEGER) AS is_indie,
       CASE WHEN coalesce(list_contains(notices, 'Optimisé pour la PS5 Pro'), false)
              OR coalesce(len(list_filter(infos, lambda s: contains(s, 'PS5 Pro Enhanced'))) > 0, false)
            THEN 1 ELSE 0 END AS is_opti_ps5_pro,
       CASE WHEN coalesce(contains(tags, 'PlayStation exclusive'), false) THEN 1 ELSE 0 END AS is_ps_exclusive,
       m.has_microtransactions,
       CASE WHEN i.id_store IS NOT NULL AND i.game_name IS NOT NULL
                 AND (contains(lower(i.id_store), 'remaster') OR contains(lower(i.game_name), 'remaster'))
            THEN 1 ELSE 0 END AS is_remaster
FROM typed AS t
LEFT JOIN /*sql:record_microtransactions*/ AS m USING (record_id)
LEFT JOIN /*sql:record_identity*/ AS i USING (record_id)
