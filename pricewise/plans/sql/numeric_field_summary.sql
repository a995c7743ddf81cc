-- Count, mean, sample standard deviation, extremes and interpolated quartiles of the main numeric fields, nulls ignored.
WITH per AS (
    SELECT r.record_id, b.base_price, s.pssstore_stars_rating, s.pssstore_stars_rating_count,
           s.metacritic_critic_score, p.hours_main_story, d.download_size, t.trophies_count
    FROM (SELECT DISTINCT record_id FROM raw_records) AS r
    LEFT JOIN /*sql:record_base_price*/ AS b USING (record_id)
    LEFT JOIN /*sql:record_review_scores*/ AS s USING (record_id)
    LEFT JOIN /*sql:record_playtime*/ AS p USING (record_id)
    LEFT JOIN /*sql:record_download_size*/ AS d USING (record_id)
    LEFT JOIN /*sql:record_trophy_count*/ AS t USING (record_id)
), long AS (
    SELECT 'base_price' AS column_name, CAST(base_price AS DOUBLE) AS v FROM per
    UNION ALL SELECT 'pssstore_stars_rating', CAST(pssstore_stars_rating AS DOUBLE) FROM per
    UNION ALL SELECT 'pssstore_stars_rating_count', CAST(pssstore_stars_rating_count AS DOUBLE) FROM per
    UNION ALL SELECT 'metacritic_critic_score', CAST(metacritic_critic_score AS DOUBLE) FROM per
    UNION ALL SELECT 'hours_main_story', CAST(hours_main_story AS DOUBLE) FROM per
    UNION ALL SELECT 'download_size', CAST(download_size AS DOUBLE) FROM per
    UNION ALL SELECT 'trophies_count', CAST(trophies_count AS DOUBLE) FROM per
), names(column_name) AS (
    VALUES ('base_price'), ('pssstore_stars_rating'), ('pssstore_stars_rating_count'), ('metacritic_critic_score'),
           ('hours_main_story'), ('download_size'), ('trophies_count')
)
SELECT n.column_name,
       count(l.v) AS count,
       avg(l.v) AS mean,
       stddev_samp(l.v) AS stddev,
       min(l.v) AS min,
       quantile_cont(l.v, 0.25) AS q1,
       quantile_cont(l.v, 0.5) AS median,
       quantile_cont(l.v, 0.75) AS q3,
       max(l.v) AS max
FROM names AS n
LEFT JOIN long AS l USING (column_name)
GROUP BY n.column_name
