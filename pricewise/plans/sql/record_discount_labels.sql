-- Right-censored labels: 1 when the depth came within the horizon, 0 when the record is old enough to know it did not.
WITH aged AS (
    SELECT d.*, DATE '2025-11-01' - r.release_date AS age
    FROM /*sql:record_days_to_discount*/ AS d JOIN /*sql:record_release_date*/ AS r USING (record_id)
)
SELECT record_id,
       CAST(CASE WHEN days_to_50_percent_discount < 365 THEN 1 WHEN age >= 365 THEN 0 END AS INTEGER)
           AS has_50_percent_discount_before_1_year,
       CAST(CASE WHEN days_to_75_percent_discount < 1095 THEN 1 WHEN age >= 1095 THEN 0 END AS INTEGER)
           AS has_75_percent_discount_before_3_year,
       CAST(CASE WHEN days_to_33_percent_discount < 219 THEN 1 WHEN age >= 219 THEN 0 END AS INTEGER)
           AS has_33_percent_discount_before_0_6_year
FROM aged
