-- Records per base-price segment; the top segment stops at 150 as the overview chart does.
WITH priced AS (
    SELECT base_price FROM /*sql:record_base_price*/ AS b
), segments AS (
    SELECT segment, CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi
    FROM (VALUES ('0 - 7.99', 0.0, 7.99), ('8 - 14.99', 8.0, 14.99), ('15 - 24.99', 15.0, 24.99),
                 ('25 - 39.99', 25.0, 39.99), ('40+', 40.0, 150.0)) AS s(segment, lo, hi)
)
SELECT s.segment, count(p.base_price) AS count
FROM segments s LEFT JOIN priced p ON p.base_price BETWEEN s.lo AND s.hi
GROUP BY s.segment
