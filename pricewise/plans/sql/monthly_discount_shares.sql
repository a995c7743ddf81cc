-- Products seen in each month, and those at or below each discount depth, every month listed.
WITH seen AS (
    SELECT h.record_id, CAST(date_trunc('month', h.date) AS DATE) AS month, h.price, b.base_price
    FROM /*sql:merged_price_history*/ AS h
    JOIN /*sql:record_release_date*/ AS r USING (record_id)
    JOIN /*sql:record_base_price*/ AS b USING (record_id)
    WHERE h.price >= 0.1 AND h.date >= r.release_date AND b.base_price > 0
), months AS (
    SELECT CAST(unnest(generate_series((SELECT min(month) FROM seen), (SELECT max(month) FROM seen), INTERVAL 1 MONTH)) AS DATE)
           AS month
), counts AS (
    SELECT m.month, t AS threshold, count(DISTINCT s.record_id) AS observed,
           count(DISTINCT s.record_id) FILTER (WHERE s.price <= s.base_price * (1 - t / 100)) AS discounted
    FROM months m CROSS JOIN (VALUES (10), (25), (33), (50), (75)) AS depths(t)
    LEFT JOIN seen s ON s.month = m.month
    GROUP BY ALL
)
SELECT month, threshold, observed, discounted,
       CASE WHEN observed > 0 THEN discounted / observed END AS share
FROM counts
