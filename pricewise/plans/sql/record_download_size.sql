-- PS5 download size in bytes when both tracker sizes read as integers and the PS5 size is positive.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp
    FROM raw_records
), vals AS (
    SELECT record_id, k, json_type(pp, '$.' || k) AS t, json_extract_string(pp, '$.' || k) AS s
    FROM src, (VALUES ('PS4Size'), ('PS5Size')) AS sizes(k)
), ints AS (
    SELECT record_id, k,
           CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s AS BIGINT)
                WHEN t = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT)
                WHEN t = 'VARCHAR' AND regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS v
    FROM vals
), sized AS (
    SELECT record_id, max(v) FILTER (WHERE k = 'PS4Size') AS ps4, max(v) FILTER (WHERE k = 'PS5Size') AS ps5
    FROM ints
    GROUP BY record_id
)
SELECT record_id, CASE WHEN ps4 IS NOT NULL AND ps5 > 0 THEN ps5 END AS download_size
FROM sized
