-- Series, deluxe-pack and DLC counts from the deals site; unreadable or missing values count 0.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg
    FROM raw_records
), vals AS (
    SELECT record_id, k, json_type(gg, '$.' || k) AS t, json_extract_string(gg, '$.' || k) AS s
    FROM src, (VALUES ('SeriesCount'), ('EditionPackCount'), ('DLCsCount')) AS counts(k)
), ints AS (
    SELECT record_id, k,
           CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s AS BIGINT)
                WHEN t = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s AS DOUBLE)) AS BIGINT)
                WHEN t = 'VARCHAR' AND regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS v
    FROM vals
)
SELECT record_id,
       coalesce(max(v) FILTER (WHERE k = 'SeriesCount'), 0) AS series_count,
       coalesce(max(v) FILTER (WHERE k = 'EditionPackCount'), 0) AS packs_deluxe_count,
       coalesce(max(v) FILTER (WHERE k = 'DLCsCount'), 0) AS dlcs_count
FROM ints
GROUP BY record_id
