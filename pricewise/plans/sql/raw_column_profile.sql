-- Type, null counts and exact distinct counts of every column of the two raw tables.
WITH r AS (SELECT count(*) AS n FROM raw_records), p AS (SELECT count(*) AS n FROM price_points)
SELECT 'raw_records' AS table_name, c.column_name, c.data_type, c.non_null, r.n - c.non_null AS nulls,
       CASE WHEN r.n = 0 THEN 0.0 ELSE (r.n - c.non_null) / r.n END AS null_share, c.distinct_values
FROM r, (
    SELECT 'record_id' AS column_name, 'bigint' AS data_type, count(record_id) AS non_null, count(DISTINCT record_id) AS distinct_values FROM raw_records
    UNION ALL SELECT 'dump_file', 'string', count(dump_file), count(DISTINCT dump_file) FROM raw_records
    UNION ALL SELECT 'dump_pos', 'int', count(dump_pos), count(DISTINCT dump_pos) FROM raw_records
    UNION ALL SELECT 'slug', 'string', count(slug), count(DISTINCT slug) FROM raw_records
    UNION ALL SELECT 'request', 'string', count(request), count(DISTINCT request) FROM raw_records
    UNION ALL SELECT 'ps_store', 'string', count(ps_store), count(DISTINCT ps_store) FROM raw_records
    UNION ALL SELECT 'gg_deals', 'string', count(gg_deals), count(DISTINCT gg_deals) FROM raw_records
    UNION ALL SELECT 'plat_prices', 'string', count(plat_prices), count(DISTINCT plat_prices) FROM raw_records
    UNION ALL SELECT 'fetched_at', 'timestamp', count(fetched_at), count(DISTINCT fetched_at) FROM raw_records
) c
UNION ALL
SELECT 'price_points', c.column_name, c.data_type, c.non_null, p.n - c.non_null,
       CASE WHEN p.n = 0 THEN 0.0 ELSE (p.n - c.non_null) / p.n END, c.distinct_values
FROM p, (
    SELECT 'record_id' AS column_name, 'bigint' AS data_type, count(record_id) AS non_null, count(DISTINCT record_id) AS distinct_values FROM price_points
    UNION ALL SELECT 'provider', 'string', count(provider), count(DISTINCT provider) FROM price_points
    UNION ALL SELECT 'entry_pos', 'int', count(entry_pos), count(DISTINCT entry_pos) FROM price_points
    UNION ALL SELECT 'x', 'string', count(x), count(DISTINCT x) FROM price_points
    UNION ALL SELECT 'y', 'string', count(y), count(DISTINCT y) FROM price_points
    UNION ALL SELECT 'fetched_at', 'timestamp', count(fetched_at), count(DISTINCT fetched_at) FROM price_points
) c
