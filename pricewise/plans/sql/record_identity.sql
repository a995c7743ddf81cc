-- Name, store id, publisher and developer: the first provider, in each field's order, that has the key.
WITH src AS (
    SELECT record_id, slug,
           CASE WHEN ltrim(ps_store) LIKE '{%' AND json_valid(ps_store) THEN ps_store::JSON END AS ps,
           CASE WHEN ltrim(gg_deals) LIKE '{%' AND json_valid(gg_deals) THEN gg_deals::JSON END AS gg,
           CASE WHEN ltrim(plat_prices) LIKE '{%' AND json_valid(plat_prices) THEN plat_prices::JSON END AS pp
    FROM raw_records
), vals AS (
    SELECT record_id, slug, field, rank,
           json_type(CASE p WHEN 'ps' THEN ps WHEN 'gg' THEN gg ELSE pp END, '$.' || k) AS t,
           json_extract_string(CASE p WHEN 'ps' THEN ps WHEN 'gg' THEN gg ELSE pp END, '$.' || k) AS s
    FROM src, (VALUES ('game_name', 1, 'ps', 'Name'), ('game_name', 2, 'gg', 'GameName'), ('game_name', 3, 'pp', 'GameName'),
                      ('publisher', 1, 'ps', 'Publisher'), ('publisher', 2, 'pp', 'Publisher'), ('publisher', 3, 'gg', 'Publisher'),
                      ('id_store', 1, 'ps', 'ID'), ('id_store', 2, 'ps', 'Sku'), ('id_store', 3, 'pp', 'PSNID'),
                      ('developer', 1, 'gg', 'Developer'), ('developer', 2, 'pp', 'Developer'), ('developer', 3, 'ps', 'Developer'))
               AS fields(field, rank, p, k)
), firsts AS (
    SELECT record_id, slug, field, arg_min_null(CASE WHEN t = 'NULL' THEN NULL ELSE s END, rank) AS v
    FROM vals
    WHERE t IS NOT NULL
    GROUP BY record_id, slug, field
)
SELECT r.record_id, r.slug AS short_url_name,
       max(f.v) FILTER (WHERE f.field = 'game_name') AS game_name,
       max(f.v) FILTER (WHERE f.field = 'publisher') AS publisher,
       max(f.v) FILTER (WHERE f.field = 'id_store') AS id_store,
       max(f.v) FILTER (WHERE f.field = 'developer') AS developer
FROM raw_records r LEFT JOIN firsts f USING (record_id)
GROUP BY r.record_id, r.slug
