-- Percent of all records with each binary flag at 1 and at 0; nulls stay in the denominator.
WITH per AS (
    SELECT p.record_id, p.is_ps4, p.is_ps5, p.is_dlc, f.is_indie, f.is_opti_ps5_pro, f.is_ps_exclusive,
           f.has_microtransactions, f.is_remaster, v.is_vr
    FROM /*sql:record_platforms*/ AS p
    LEFT JOIN /*sql:record_flags*/ AS f USING (record_id)
    LEFT JOIN /*sql:record_vr_flag*/ AS v USING (record_id)
), long AS (
    SELECT 'is_ps4' AS flag, is_ps4 AS v FROM per
    UNION ALL SELECT 'is_ps5', is_ps5 FROM per
    UNION ALL SELECT 'is_dlc', is_dlc FROM per
    UNION ALL SELECT 'is_indie', is_indie FROM per
    UNION ALL SELECT 'is_opti_ps5_pro', is_opti_ps5_pro FROM per
    UNION ALL SELECT 'is_ps_exclusive', is_ps_exclusive FROM per
    UNION ALL SELECT 'has_microtransactions', has_microtransactions FROM per
    UNION ALL SELECT 'is_remaster', is_remaster FROM per
    UNION ALL SELECT 'is_vr', is_vr FROM per
)
SELECT flag,
       coalesce(count(*) FILTER (WHERE v = 1) * 100.0 / nullif(count(*), 0), 0.0) AS pct_one,
       coalesce(count(*) FILTER (WHERE v = 0) * 100.0 / nullif(count(*), 0), 0.0) AS pct_zero
FROM long
GROUP BY flag
