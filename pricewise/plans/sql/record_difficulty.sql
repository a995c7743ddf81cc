-- Tracker difficulty (current, else previous, when positive and both read), else 8 for a 'Difficult' deals tag.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg
    FROM raw_records
), vals AS (
    SELECT record_id, k, json_type(pp, '$.' || k) AS t, json_extract_string(pp, '$.' || k) AS s
    FROM src, (VALUES ('Difficulty'), ('OldDifficulty')) AS levels(k)
), ints AS (
    SELECT record_id, k,
           CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s AS BIGINT)
                WHEN t = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT)
                WHEN t = 'VARCHAR' AND regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS v
    FROM vals
), levels AS (
    SELECT record_id, max(v) FILTER (WHERE k = 'Difficulty') AS cur, max(v) FILTER (WHERE k = 'OldDifficulty') AS old
    FROM ints
    GROUP BY record_id
), tags AS (
    SELECT record_id,
           CASE WHEN json_type(gg, '$.Tags') = 'VARCHAR' THEN json_extract_string(gg, '$.Tags')
                WHEN json_type(gg, '$.Tags') NOT IN ('NULL') THEN json_extract(gg, '$.Tags')::VARCHAR END AS tag_text
    FROM src
)
SELECT l.record_id,
       coalesce(CASE WHEN l.cur IS NOT NULL AND l.old IS NOT NULL
                     THEN CASE WHEN l.cur > 0 THEN l.cur WHEN l.old > 0 THEN l.old END END,
                CASE WHEN contains(t.tag_text, 'Difficult') THEN 8 END) AS difficulty
FROM levels l JOIN tags t USING (record_id)
