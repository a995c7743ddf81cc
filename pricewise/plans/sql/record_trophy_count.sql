-- Sum of the tracker's four trophy grades that read as integers of 0 or more, per record.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp
    FROM raw_records
), vals AS (
    SELECT record_id, json_type(pp, '$.' || k) AS t, json_extract_string(pp, '$.' || k) AS s
    FROM src, (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')) AS grades(k)
), ints AS (
    SELECT record_id,
           CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s AS BIGINT)
                WHEN t = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT)
                WHEN t = 'VARCHAR' AND regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS v
    FROM vals
)
SELECT record_id, CAST(sum(v) FILTER (WHERE v >= 0) AS BIGINT) AS trophies_count
FROM ints
GROUP BY record_id
