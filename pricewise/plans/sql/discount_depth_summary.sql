-- Per discount depth: records that reached it, their share of all records, and the days it took.
WITH days AS (
    SELECT * FROM /*sql:record_days_to_discount*/ AS d
), long AS (
    SELECT 10 AS threshold, days_to_10_percent_discount AS n FROM days
    UNION ALL SELECT 25, days_to_25_percent_discount FROM days
    UNION ALL SELECT 33, days_to_33_percent_discount FROM days
    UNION ALL SELECT 50, days_to_50_percent_discount FROM days
    UNION ALL SELECT 75, days_to_75_percent_discount FROM days
)
SELECT threshold,
       count(n) AS reached,
       count(n) * 100.0 / count(*) AS pct_reached,
       quantile_cont(n, 0.5) AS median_days,
       avg(n) AS mean_days,
       min(n) AS min_days,
       max(n) AS max_days
FROM long
GROUP BY threshold
ORDER BY threshold
