-- Equal-width histograms of base price (30 bins) and days to 50% off (50 bins) over [min, max], last bin closed,
-- empty bins kept; a single-valued series spreads over [v - 0.5, v + 0.5]. Each row carries the series mean and median.
WITH per AS (
    SELECT b.record_id, CAST(b.base_price AS DOUBLE) AS price, CAST(d.days_to_50_percent_discount AS DOUBLE) AS days
    FROM /*sql:record_base_price*/ AS b
    LEFT JOIN /*sql:record_days_to_discount*/ AS d USING (record_id)
), long AS (
    SELECT 'base_price' AS series, 30 AS bins, price AS v FROM per WHERE price IS NOT NULL
    UNION ALL
    SELECT 'days_to_50', 50, days FROM per WHERE days IS NOT NULL
), stats AS (
    SELECT series, any_value(bins) AS bins, min(v) AS lo, max(v) AS hi, avg(v) AS mean, quantile_cont(v, 0.5) AS median
    FROM long GROUP BY series
), bounds AS (
    SELECT *, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo2, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi2
    FROM stats
), widths AS (
    SELECT *, (hi2 - lo2) / bins AS width FROM bounds
), counts AS (
    SELECT l.series, least(CAST(floor((l.v - w.lo2) / w.width) AS INTEGER) + 1, w.bins) AS bin, count(*) AS count
    FROM long AS l JOIN widths AS w USING (series)
    GROUP BY ALL
), frame AS (
    SELECT w.*, unnest(range(1, w.bins + 1)) AS bin FROM widths AS w
)
SELECT f.series, CAST(f.bin AS INTEGER) AS bin,
       f.lo2 + (f.bin - 1) * f.width AS lower,
       CASE WHEN f.bin = f.bins THEN f.lo2 + f.bins * f.width ELSE f.lo2 + f.bin * f.width END AS upper,
       coalesce(c.count, 0) AS count, f.mean, f.median
FROM frame AS f
LEFT JOIN counts AS c ON c.series = f.series AND c.bin = f.bin
