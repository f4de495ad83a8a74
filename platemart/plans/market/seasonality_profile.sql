WITH series AS (
    SELECT unnest([marque_label, 'Tous']) AS marque, datv FROM {{new_vehicles}}
), months AS (
    SELECT marque, month(datv)::INT AS mois, count(DISTINCT year(datv)) AS n_years, count(*) / n_years AS mean_ventes
    FROM series
    WHERE marque IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       row_number() OVER (PARTITION BY marque ORDER BY mean_ventes DESC, mois) = 1 AS is_peak,
       row_number() OVER (PARTITION BY marque ORDER BY mean_ventes, mois) = 1 AS is_low
FROM months
