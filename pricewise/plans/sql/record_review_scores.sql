-- Critic score, critic user score (times 10), store star average and vote count; negatives and unreadable values give null.
WITH src AS (
    SELECT record_id,
           CASE WHEN ltrim(ps_store) LIKE '{%' AND json_valid(ps_store) THEN ps_store::JSON END AS ps,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg
    FROM raw_records
), raw AS (
    SELECT record_id,
           json_type(gg, '$.MetacriticScore.score') AS t_score, json_extract_string(gg, '$.MetacriticScore.score') AS s_score,
           json_type(gg, '$.MetacriticScore.user_score') AS t_user, json_extract_string(gg, '$.MetacriticScore.user_score') AS s_user,
           json_type(ps, '$.StarRatingAverage') AS t_stars, json_extract_string(ps, '$.StarRatingAverage') AS s_stars,
           json_type(ps, '$.StarRatingTotalCount') AS t_votes, json_extract_string(ps, '$.StarRatingTotalCount') AS s_votes
    FROM src
), readings AS (
    SELECT record_id,
           CASE WHEN t_score IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_score AS BIGINT)
                WHEN t_score = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s_score AS DOUBLE)) AS BIGINT)
                WHEN t_score = 'VARCHAR' AND regexp_full_match(s_score, '[+-]?[0-9]+') THEN TRY_CAST(s_score AS BIGINT) END AS score,
           CASE WHEN t_user IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(trunc(TRY_CAST(s_user AS DOUBLE)) AS BIGINT) * 10 END AS user_score,
           CASE WHEN t_stars IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_stars AS DOUBLE)
                WHEN t_stars = 'VARCHAR' AND regexp_full_match(s_stars, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(s_stars AS DOUBLE) END AS stars,
           CASE WHEN t_votes IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_votes AS BIGINT)
                WHEN t_votes = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(s_votes AS DOUBLE)) AS BIGINT)
                WHEN t_votes = 'VARCHAR' AND regexp_full_match(s_votes, '[+-]?[0-9]+') THEN TRY_CAST(s_votes AS BIGINT) END AS votes
    FROM raw
)
SELECT record_id,
       CASE WHEN score >= 0 THEN score END AS metacritic_critic_score,
       CASE WHEN user_score >= 0 THEN user_score END AS metacritic_critic_userscore,
       CASE WHEN stars >= 0 THEN round(stars, 2) END AS pssstore_stars_rating,
       CASE WHEN votes >= 0 THEN votes END AS pssstore_stars_rating_count
FROM readings
