-- Records per download-size range in gigabytes (GiB); each range excludes its lower bound and includes its upper one.
WITH sized AS (
    SELECT download_size / 1073741824.0 AS g FROM /*sql:record_download_size*/ AS d
), ranges AS (
    SELECT size_range, CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi
    FROM (VALUES ('0-1', 0, 1), ('1-5', 1, 5), ('5-10', 5, 10), ('10-25', 10, 25), ('25-50', 25, 50),
                 ('50-150', 50, 150)) AS r(size_range, lo, hi)
)
SELECT r.size_range, count(s.g) AS count
FROM ranges r LEFT JOIN sized s ON s.g > r.lo AND s.g <= r.hi
GROUP BY r.size_range
