-- Best discount within 30 and 60 days of release (release day and day n included), and the early-discount flags.
WITH lows AS (
    SELECT h.record_id,
           min(h.price) FILTER (WHERE h.date - r.release_date <= 30) AS low_30,
           min(h.price) FILTER (WHERE h.date - r.release_date <= 60) AS low_60
    FROM /*sql:merged_price_history*/ AS h JOIN /*sql:record_release_date*/ AS r USING (record_id)
    WHERE h.price >= 0.1 AND h.date >= r.release_date
    GROUP BY h.record_id
), pct AS (
    SELECT b.record_id,
           CASE WHEN b.base_price > 0 THEN round((b.base_price - l.low_30) / b.base_price * 100, 2) END AS p30,
           CASE WHEN b.base_price > 0 THEN round((b.base_price - l.low_60) / b.base_price * 100, 2) END AS p60
    FROM /*sql:record_base_price*/ AS b LEFT JOIN lows l USING (record_id)
)
SELECT record_id,
       p30 AS discount_pct_at_30d,
       p60 AS discount_pct_at_60d,
       CAST(coalesce(p30 >= 5, false) AS INTEGER) AS has_5pct_discount_at_30d,
       CAST(coalesce(p60 >= 10, false) AS INTEGER) AS has_10pct_discount_at_60d
FROM pct
