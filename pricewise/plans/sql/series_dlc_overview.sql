-- Records in a series, with DLC, or selling microtransactions, with the mean, median and largest counts.
WITH per AS (
    SELECT c.record_id, c.series_count, c.dlcs_count, m.has_microtransactions
    FROM /*sql:record_content_counts*/ AS c
    LEFT JOIN /*sql:record_microtransactions*/ AS m USING (record_id)
)
SELECT count(*) AS records,
       count(*) FILTER (WHERE series_count > 0) AS in_series,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE series_count > 0) * 100.0 / count(*) END AS pct_in_series,
       avg(series_count) FILTER (WHERE series_count > 0) AS mean_series,
       quantile_cont(series_count, 0.5) FILTER (WHERE series_count > 0) AS median_series,
       max(series_count) FILTER (WHERE series_count > 0) AS max_series,
       count(*) FILTER (WHERE dlcs_count > 0) AS with_dlc,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE dlcs_count > 0) * 100.0 / count(*) END AS pct_with_dlc,
       avg(dlcs_count) FILTER (WHERE dlcs_count > 0) AS mean_dlc,
       quantile_cont(dlcs_count, 0.5) FILTER (WHERE dlcs_count > 0) AS median_dlc,
       count(*) FILTER (WHERE has_microtransactions = 1) AS with_microtransactions
FROM per
