-- Main-story and completionist hours from the deals site's HowLong figures and the tracker's hour range.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg
    FROM raw_records
), vals AS (
    SELECT record_id, k,
           json_type(CASE WHEN p = 'gg' THEN gg ELSE pp END, path) AS t,
           json_extract_string(CASE WHEN p = 'gg' THEN gg ELSE pp END, path) AS s
    FROM src, (VALUES ('ms', 'gg', '$.HowLong.main_story'), ('mpe', 'gg', '$.HowLong.main_plus_extra'),
                      ('c', 'gg', '$.HowLong.completionist'), ('a', 'gg', '$.HowLong.all_styles'),
                      ('lo', 'pp', '$.HoursLow'), ('hi', 'pp', '$.HoursHigh')) AS fields(k, p, path)
), ints AS (
    SELECT record_id, k,
           CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s AS BIGINT)
                WHEN t = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT)
                WHEN t = 'VARCHAR' AND regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS v
    FROM vals
), hours AS (
    SELECT record_id,
           max(v) FILTER (WHERE k = 'ms') AS ms, max(v) FILTER (WHERE k = 'mpe') AS mpe,
           max(v) FILTER (WHERE k = 'c') AS c, max(v) FILTER (WHERE k = 'a') AS a,
           max(v) FILTER (WHERE k = 'lo' AND v <> -1) AS lo, max(v) FILTER (WHERE k = 'hi' AND v <> -1) AS hi
    FROM ints
    GROUP BY record_id
), picked AS (
    SELECT record_id, coalesce(ms, a, lo) AS main,
           CASE WHEN mpe IS NOT NULL THEN ms ELSE coalesce(hi, c) END AS compl
    FROM hours
)
SELECT record_id,
       CASE WHEN main >= 0 THEN main END AS hours_main_story,
       CASE WHEN compl >= 0 THEN compl END AS hours_completionist
FROM picked
