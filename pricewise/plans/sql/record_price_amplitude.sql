-- Range of merged-history prices of at least 0.1 and the deepest discount against the base price.
WITH bounds AS (
    SELECT record_id, min(price) AS lo, max(price) AS hi
    FROM /*sql:merged_price_history*/ AS h
    WHERE price >= 0.1
    GROUP BY record_id
)
SELECT b.record_id,
       x.hi - x.lo AS price_range,
       CASE WHEN b.base_price > 0 THEN (b.base_price - x.lo) / b.base_price * 100 END AS max_discount_percent
FROM /*sql:record_base_price*/ AS b LEFT JOIN bounds x USING (record_id)
