-- Days from release to the first merged-history date, floored at 0; null without a history or release date.
WITH first_dates AS (
    SELECT record_id, min(date) AS first_date FROM /*sql:merged_price_history*/ AS h GROUP BY record_id
)
SELECT r.record_id,
       CAST(CASE WHEN f.first_date IS NOT NULL AND r.release_date IS NOT NULL THEN greatest(f.first_date - r.release_date, 0) END AS INTEGER) AS days_to_first_price_record
FROM /*sql:record_release_date*/ AS r LEFT JOIN first_dates f USING (record_id)
