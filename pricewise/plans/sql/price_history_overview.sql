-- Catalog-wide roll-up of the per-record history statistics, with counts of records whose feed has anomalies.
WITH span AS (
    SELECT * FROM /*sql:history_span*/ AS s
), cadence AS (
    SELECT * FROM /*sql:history_update_cadence*/ AS c
), drops AS (
    SELECT * FROM /*sql:history_price_drops*/ AS d
), quality AS (
    SELECT * FROM /*sql:history_feed_quality*/ AS q
), plausible AS (
    SELECT record_id, min(price) FILTER (WHERE price >= 0.1) AS min_price
    FROM /*sql:merged_price_history*/ AS m
    GROUP BY record_id
), prices AS (
    SELECT * FROM /*sql:record_base_price*/ AS b
), per AS (
    SELECT s.record_id, s.first_date, s.last_date, s.entry_count, c.avg_days_between_updates,
           coalesce(d.price_drops, 0) AS price_drops, q.has_valid_data, q.has_zero_prices, q.has_negative_prices,
           CASE WHEN b.base_price > 0 THEN (b.base_price - p.min_price) / b.base_price * 100 END AS max_discount_percent
    FROM span s
    LEFT JOIN cadence c USING (record_id)
    LEFT JOIN drops d USING (record_id)
    LEFT JOIN quality q USING (record_id)
    LEFT JOIN plausible p USING (record_id)
    LEFT JOIN prices b USING (record_id)
)
SELECT count(*) FILTER (WHERE entry_count > 0) AS with_history,
       count(*) FILTER (WHERE NOT entry_count > 0) AS without_history,
       min(first_date) AS earliest_date,
       max(last_date) AS latest_date,
       avg(entry_count) FILTER (WHERE entry_count > 0) AS mean_entries,
       quantile_cont(entry_count, 0.5) FILTER (WHERE entry_count > 0) AS median_entries,
       avg(price_drops) FILTER (WHERE entry_count > 0) AS mean_drops,
       count(*) FILTER (WHERE entry_count > 0 AND price_drops = 0) AS no_drop_records,
       avg(avg_days_between_updates) FILTER (WHERE entry_count > 0) AS mean_cadence,
       avg(max_discount_percent) FILTER (WHERE entry_count > 0) AS mean_max_discount,
       count(*) FILTER (WHERE coalesce(has_zero_prices, false)) AS zero_price_records,
       count(*) FILTER (WHERE coalesce(has_negative_prices, false)) AS negative_price_records,
       count(*) FILTER (WHERE NOT coalesce(has_valid_data, false)) AS invalid_records
FROM per
