WITH days AS (
    SELECT day::DATE AS jour, unnest(['VP', 'VU']) AS marche, year(day) AS annee, month(day) AS mois,
           quarter(day) AS trimestre, dayofyear(day) AS jour_annee, isodow(day) - 1 AS jour_semaine
    FROM generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS year_days(day)
), flagged AS (
    SELECT *, jour_semaine >= 5 AS est_weekend, jour_semaine < 5 AS est_jour_ouvrable, marche = 'VU' AS est_vu,
           mois BETWEEN 7 AND 9 AS est_vacances_scolaires, day(jour) >= 25 AS est_fin_mois,
           day(jour) <= 5 AS est_debut_mois, mois % 3 = 1 AS est_debut_trimestre,
           mois >= 11 AS est_novembre_decembre, mois <= 2 AS est_janvier_fevrier,
           jour IN (SELECT jour FROM {{period_days}} WHERE kind = 'ramadan') AS est_ramadan,
           jour IN (SELECT jour FROM {{period_days}} WHERE kind = 'holiday') AS est_fete_publique,
           trimestre = 1 AS est_t1, trimestre = 2 AS est_t2, trimestre = 3 AS est_t3, trimestre = 4 AS est_t4,
           mois = 1 AS mois_1, mois = 2 AS mois_2, mois = 3 AS mois_3, mois = 4 AS mois_4,
           mois = 5 AS mois_5, mois = 6 AS mois_6, mois = 7 AS mois_7, mois = 8 AS mois_8,
           mois = 9 AS mois_9, mois = 10 AS mois_10, mois = 11 AS mois_11, mois = 12 AS mois_12,
           jour_semaine = 0 AS js_0, jour_semaine = 1 AS js_1, jour_semaine = 2 AS js_2, jour_semaine = 3 AS js_3,
           jour_semaine = 4 AS js_4, jour_semaine = 5 AS js_5, jour_semaine = 6 AS js_6
    FROM days
)
SELECT jour, marche, COLUMNS(* EXCLUDE (jour, marche))::INT, NULL::DOUBLE AS ventes FROM flagged
