-- Mean positive base price and priced-record count per PEGI age and per ESRB label.
WITH per AS (
    SELECT r.record_id, r.pegi_rating, r.esrb_rating, b.base_price
    FROM /*sql:record_age_ratings*/ AS r
    LEFT JOIN /*sql:record_base_price*/ AS b USING (record_id)
)
SELECT 'pegi' AS dimension, CAST(pegi_rating AS VARCHAR) AS value,
       count(*) FILTER (WHERE base_price > 0) AS priced,
       avg(base_price) FILTER (WHERE base_price > 0) AS mean_price
FROM per WHERE pegi_rating IS NOT NULL GROUP BY pegi_rating
UNION ALL
SELECT 'esrb', esrb_rating,
       count(*) FILTER (WHERE base_price > 0),
       avg(base_price) FILTER (WHERE base_price > 0)
FROM per WHERE esrb_rating IS NOT NULL GROUP BY esrb_rating
