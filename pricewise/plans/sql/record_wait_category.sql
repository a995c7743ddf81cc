-- Wait class of each discount depth; records with no such discount yet are split by their age at the snapshot.
WITH days AS (
    SELECT * FROM /*sql:record_days_to_discount*/ AS d
), aged AS (
    SELECT d.*, DATE '2025-11-01' - r.release_date AS age
    FROM days d JOIN /*sql:record_release_date*/ AS r USING (record_id)
)
SELECT record_id,
       CASE WHEN days_to_10_percent_discount IS NULL
            THEN CASE WHEN age >= 730 THEN 'jamais_ou_plus' ELSE 'moins_de_2_ans_sans_baisse' END
            WHEN days_to_10_percent_discount <= 91 THEN '0-3_mois'
            WHEN days_to_10_percent_discount <= 181 THEN '3-6_mois'
            WHEN days_to_10_percent_discount <= 366 THEN '6-12_mois'
            WHEN days_to_10_percent_discount <= 731 THEN '1-2_ans'
            ELSE 'jamais_ou_plus' END AS days_to_10_percent_discount_category,
       CASE WHEN days_to_25_percent_discount IS NULL
            THEN CASE WHEN age >= 730 THEN 'jamais_ou_plus' ELSE 'moins_de_2_ans_sans_baisse' END
            WHEN days_to_25_percent_discount <= 91 THEN '0-3_mois'
            WHEN days_to_25_percent_discount <= 181 THEN '3-6_mois'
            WHEN days_to_25_percent_discount <= 366 THEN '6-12_mois'
            WHEN days_to_25_percent_discount <= 731 THEN '1-2_ans'
            ELSE 'jamais_ou_plus' END AS days_to_25_percent_discount_category,
       CASE WHEN days_to_33_percent_discount IS NULL
            THEN CASE WHEN age >= 730 THEN 'jamais_ou_plus' ELSE 'moins_de_2_ans_sans_baisse' END
            WHEN days_to_33_percent_discount <= 91 THEN '0-3_mois'
            WHEN days_to_33_percent_discount <= 181 THEN '3-6_mois'
            WHEN days_to_33_percent_discount <= 366 THEN '6-12_mois'
            WHEN days_to_33_percent_discount <= 731 THEN '1-2_ans'
            ELSE 'jamais_ou_plus' END AS days_to_33_percent_discount_category,
       CASE WHEN days_to_50_percent_discount IS NULL
            THEN CASE WHEN age >= 730 THEN 'jamais_ou_plus' ELSE 'moins_de_2_ans_sans_baisse' END
            WHEN days_to_50_percent_discount <= 91 THEN '0-3_mois'
            WHEN days_to_50_percent_discount <= 181 THEN '3-6_mois'
            WHEN days_to_50_percent_discount <= 366 THEN '6-12_mois'
            WHEN days_to_50_percent_discount <= 731 THEN '1-2_ans'
            ELSE 'jamais_ou_plus' END AS days_to_50_percent_discount_category,
       CASE WHEN days_to_75_percent_discount IS NULL
            THEN CASE WHEN age >= 730 THEN 'jamais_ou_plus' ELSE 'moins_de_2_ans_sans_baisse' END
            WHEN days_to_75_percent_discount <= 91 THEN '0-3_mois'
            WHEN days_to_75_percent_discount <= 181 THEN '3-6_mois'
            WHEN days_to_75_percent_discount <= 366 THEN '6-12_mois'
            WHEN days_to_75_percent_discount <= 731 THEN '1-2_ans'
            ELSE 'jamais_ou_plus' END AS days_to_75_percent_discount_category
FROM aged
