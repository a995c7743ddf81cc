-- Kaplan-Meier share of products that reached each discount depth by each day after release.
WITH waits AS (
    SELECT t AS threshold, DATE '2025-11-01' - r.release_date AS age,
           CASE t WHEN 10 THEN days_to_10_percent_discount WHEN 25 THEN days_to_25_percent_discount
                  WHEN 33 THEN days_to_33_percent_discount WHEN 50 THEN days_to_50_percent_discount
                  ELSE days_to_75_percent_discount END AS reached_on
    FROM /*sql:record_days_to_discount*/ AS d
    JOIN /*sql:record_release_date*/ AS r USING (record_id)
    JOIN /*sql:record_base_price*/ AS b USING (record_id)
    CROSS JOIN (VALUES (10), (25), (33), (50), (75)) AS depths(t)
    WHERE r.release_date <= DATE '2025-11-01' AND b.base_price > 0
), days AS (
    SELECT threshold, coalesce(reached_on, age) AS day, count(reached_on) AS reached, count(*) AS leaving
    FROM waits GROUP BY ALL
), risks AS (
    SELECT threshold, day, reached, sum(leaving) OVER (PARTITION BY threshold ORDER BY day DESC) AS at_risk
    FROM days
)
SELECT threshold, CAST(day AS INTEGER) AS day, reached, CAST(at_risk AS BIGINT) AS at_risk,
       1 - product(1 - reached / at_risk) OVER (PARTITION BY threshold ORDER BY day) AS share_reached
FROM risks
WHERE reached > 0
