-- Store stars and vote counts (mean and median), and how many records carry a critic score.
WITH scores AS (
    SELECT * FROM /*sql:record_review_scores*/ AS s
)
SELECT avg(pssstore_stars_rating) AS mean_stars,
       quantile_cont(pssstore_stars_rating, 0.5) AS median_stars,
       avg(pssstore_stars_rating_count) AS mean_votes,
       quantile_cont(pssstore_stars_rating_count, 0.5) AS median_votes,
       count(metacritic_critic_score) AS critic_records,
       avg(metacritic_critic_score) AS mean_critic,
       avg(metacritic_critic_userscore) FILTER (WHERE metacritic_critic_score IS NOT NULL) AS mean_user,
       CASE WHEN count(*) > 0 THEN count(metacritic_critic_score) * 100.0 / count(*) END AS critic_coverage_pct
FROM scores
