-- Records per wait class for each discount depth, with their share of all records; every class is listed.
WITH cats AS (
    SELECT * FROM /*sql:record_wait_category*/ AS c
), long AS (
    SELECT 10 AS threshold, days_to_10_percent_discount_category AS category FROM cats
    UNION ALL SELECT 25, days_to_25_percent_discount_category FROM cats
    UNION ALL SELECT 33, days_to_33_percent_discount_category FROM cats
    UNION ALL SELECT 50, days_to_50_percent_discount_category FROM cats
    UNION ALL SELECT 75, days_to_75_percent_discount_category FROM cats
), totals AS (
    SELECT threshold, count(*) AS n FROM long GROUP BY threshold
), counts AS (
    SELECT threshold, category, count(*) AS c FROM long GROUP BY threshold, category
), grid AS (
    SELECT threshold, category
    FROM (VALUES (10), (25), (33), (50), (75)) AS d(threshold),
         (VALUES ('0-3_mois'), ('3-6_mois'), ('6-12_mois'), ('1-2_ans'),
                 ('jamais_ou_plus'), ('moins_de_2_ans_sans_baisse')) AS w(category)
)
SELECT g.threshold, g.category,
       coalesce(c.c, 0) AS count,
       coalesce(c.c, 0) / t.n AS share
FROM grid g
JOIN totals t USING (threshold)
LEFT JOIN counts c USING (threshold, category)
