-- Records that the store catalog leaves out, with the first reason that holds.
WITH records AS (
    SELECT w.record_id, i.id_store, i.game_name,
           r.release_date IS NULL OR r.release_date <= DATE '2025-11-01' AS not_future,
           coalesce(w.request IN ('games_ps5', 'games_ps4', 'dlcs_ps5'), false) AS known_list,
           coalesce(r.release_date >= DATE '2020-11-10'
                    AND b.base_price >= CASE w.request WHEN 'games_ps5' THEN 1 ELSE 1000 END, false) AS recent_and_priced,
           (a.pegi_rating IS NOT NULL OR a.esrb_rating IS NOT NULL) AND l.lowest_price IS NOT NULL AS complete
    FROM raw_records w
    JOIN /*sql:record_identity*/ AS i USING (record_id)
    JOIN /*sql:record_release_date*/ AS r USING (record_id)
    JOIN /*sql:record_base_price*/ AS b USING (record_id)
    JOIN /*sql:record_age_ratings*/ AS a USING (record_id)
    JOIN /*sql:lowest_history_price*/ AS l USING (record_id)
), passing AS (
    SELECT *, not_future AND (NOT known_list OR recent_and_priced) AS in_scope FROM records
), judged AS (
    SELECT record_id,
           CASE WHEN NOT in_scope THEN 'out_of_scope' WHEN NOT complete THEN 'incomplete'
                WHEN id_store IS NULL OR id_store NOT IN (SELECT id_store FROM passing
                                                          WHERE in_scope AND complete AND id_store IS NOT NULL AND game_name IS NOT NULL)
                THEN 'null_key' END AS reason
    FROM passing
)
SELECT record_id, reason FROM judged WHERE reason IS NOT NULL
