-- Release date from the store's text, else the tracker's, when it is a real yyyy-M-d date; flagged after the snapshot.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp,
           CASE WHEN ltrim(ps_store) LIKE '{%' AND json_valid(ps_store) THEN ps_store::JSON END AS ps
    FROM raw_records
), texts AS (
    SELECT record_id,
           CASE WHEN json_type(ps, '$.ReleaseDate') IS NOT NULL AND json_type(ps, '$.ReleaseDate') <> 'NULL'
                THEN json_extract_string(ps, '$.ReleaseDate')
                ELSE json_extract_string(pp, '$.ReleaseDate') END AS s
    FROM src
), dated AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS release_date
    FROM texts
)
SELECT record_id, release_date,
       CASE WHEN release_date IS NOT NULL THEN release_date > DATE '2025-11-01' END AS is_future
FROM dated
