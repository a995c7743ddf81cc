-- Release-date range, missing dates, age at the snapshot (2025-11-01) and counts of recent and old records.
WITH dated AS (
    SELECT release_date, DATE '2025-11-01' - release_date AS age
    FROM /*sql:record_release_date*/ AS r
)
SELECT min(release_date) AS first_release,
       max(release_date) AS last_release,
       max(release_date) - min(release_date) AS span_days,
       count(*) FILTER (WHERE release_date IS NULL) AS missing,
       avg(age) AS mean_age,
       quantile_cont(age, 0.5) AS median_age,
       min(age) AS min_age,
       max(age) AS max_age,
       count(*) FILTER (WHERE age BETWEEN 0 AND 30) AS recent_30,
       count(*) FILTER (WHERE age BETWEEN 0 AND 90) AS recent_90,
       count(*) FILTER (WHERE age BETWEEN 0 AND 180) AS recent_180,
       count(*) FILTER (WHERE age BETWEEN 0 AND 365) AS recent_365,
       count(*) FILTER (WHERE age / 365.25 >= 2) AS older_2y,
       count(*) FILTER (WHERE age / 365.25 >= 5) AS older_5y,
       count(*) FILTER (WHERE age / 365.25 >= 10) AS older_10y,
       CASE WHEN count(release_date) > 0
            THEN count(*) FILTER (WHERE age BETWEEN 0 AND 365) / count(release_date) END AS share_recent_365
FROM dated
