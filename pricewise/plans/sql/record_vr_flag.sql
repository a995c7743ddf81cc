-- 1 when any provider shows VR support: store notices, deals-site VR infos, or the tracker's IsVR of 1.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(ps_store) LIKE '{%' AND json_valid(ps_store) THEN ps_store::JSON END AS ps,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp
    FROM raw_records
), texts AS (
    SELECT record_id,
           CASE WHEN json_type(ps, '$.Notices[0]') = 'ARRAY'
                THEN list_filter(CAST(json_extract(ps, '$.Notices[0]') AS VARCHAR[]), lambda x: x IS NOT NULL) END AS notices,
           CASE WHEN json_type(gg, '$.InfosVR') = 'ARRAY' THEN CAST(json_extract(gg, '$.InfosVR') AS VARCHAR[])
                WHEN json_type(gg, '$.InfosVR') = 'VARCHAR' THEN [json_extract_string(gg, '$.InfosVR')] END AS infos,
           json_type(pp, '$.IsVR') AS t_vr, json_extract_string(pp, '$.IsVR') AS s_vr
    FROM src
)
SELECT record_id,
       CASE WHEN coalesce(len(list_filter(notices, lambda n: contains(n, 'Casque PS VR requis') OR contains(n, 'Casque PS VR activé')
                                                OR contains(n, 'PlayStation VR2 facultatif') OR contains(n, 'Style de jeu VR')
                                                OR contains(n, 'Vibration du casque PlayStation VR2'))), 0) > 0
              OR coalesce(len(list_filter(infos, lambda n: contains(n, 'VR play style') OR contains(n, 'PlayStation VR2 required')
                                                OR contains(n, 'PlayStation VR2 optional')
                                                OR contains(n, 'PS VR2 Sense controller trigger effect')
                                                OR contains(n, 'PS VR2 Sense controllers optional'))), 0) > 0
              OR (CASE WHEN t_vr IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_vr AS BIGINT)
                       WHEN t_vr = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s_vr AS DOUBLE)) AS BIGINT)
                       WHEN t_vr = 'VARCHAR' AND regexp_full_match(s_vr, '[+-]?[0-9]+') THEN TRY_CAST(s_vr AS BIGINT) END) = 1
            THEN 1 ELSE 0 END AS is_vr
FROM texts
