-- Records on both consoles, on PS4 only and on PS5 only.
WITH p AS (
    SELECT * FROM /*sql:record_platforms*/ AS r
)
SELECT count(*) FILTER (WHERE is_ps4 = 1 AND is_ps5 = 1) AS both,
       count(*) FILTER (WHERE is_ps4 = 1 AND is_ps5 = 0) AS ps4_only,
       count(*) FILTER (WHERE is_ps5 = 1 AND is_ps4 = 0) AS ps5_only
FROM p
