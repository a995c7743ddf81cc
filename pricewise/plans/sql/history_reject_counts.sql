-- Price entries the merge leaves out, per provider and reason; repeated deliveries count once.
WITH entries AS (
    SELECT DISTINCT record_id, provider, entry_pos,
           CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END AS d,
           CASE WHEN regexp_full_match(y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(y AS DOUBLE) END AS p
    FROM price_points
), judged AS (
    SELECT provider, CASE WHEN d IS NULL THEN 'bad_date' WHEN d > DATE '2025-11-01' THEN 'after_as_of'
                          WHEN p IS NULL OR p <= 0 THEN 'bad_price' END AS reason
    FROM entries
)
SELECT p.provider, r.reason, count(j.reason) AS entries
FROM (VALUES ('GGDeals'), ('PlatPrices')) AS p(provider)
CROSS JOIN (VALUES ('bad_date'), ('after_as_of'), ('bad_price')) AS r(reason)
LEFT JOIN judged j ON j.provider = p.provider AND j.reason = r.reason
GROUP BY ALL
