WITH vehicles AS {{new_vehicles}},
brands AS (SELECT marque_label AS name, count(*) AS n FROM vehicles WHERE marque_label IS NOT NULL GROUP BY 1),
years AS (SELECT year(datv) AS annee, count(*) AS n FROM vehicles GROUP BY 1),
months AS (SELECT month_start, count(*) AS n FROM vehicles GROUP BY 1),
seasons AS (SELECT month(month_start)::INT AS mois, avg(n) AS mean FROM months GROUP BY 1)
SELECT count(*) AS n_rows, count(*) FILTER (im_ri = 10) AS n_new, count(*) FILTER (im_ri = 20) AS n_used,
       min(datv) FILTER (im_ri = 10) AS first_day, max(datv) FILTER (im_ri = 10) AS last_day,
       (SELECT count(*) FROM brands) AS n_brands,
       (SELECT name FROM brands ORDER BY n DESC, name LIMIT 1) AS top_brand,
       100 * (SELECT max(n) FROM brands) / n_new AS top_brand_pct,
       100 * (SELECT list_sum(max(n, 3)) FROM brands) / n_new AS top3_pct,
       (SELECT 100 * arg_max(n, annee) / arg_min(n, annee) - 100 FROM years HAVING count(*) > 1) AS trend_pct,
       (SELECT avg(n) FROM months) AS monthly_mean,
       (SELECT stddev_samp(n) FROM months) AS monthly_std,
       (SELECT min(n) FROM months) AS monthly_min,
       (SELECT max(n) FROM months) AS monthly_max,
       (SELECT mois FROM seasons ORDER BY mean DESC, mois LIMIT 1) AS peak_mois,
       (SELECT mois FROM seasons ORDER BY mean, mois LIMIT 1) AS low_mois
FROM registrations
