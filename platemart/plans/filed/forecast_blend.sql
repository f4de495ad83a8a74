WITH months AS (
    SELECT societe, scenario, marche, month_start, month(month_start) AS mois,
           max(prevision) FILTER (model_name = 'seasonal_ar') AS seasonal_ar,
           max(prevision) FILTER (model_name = 'trend') AS trend
    FROM {{current_figures}}
    WHERE year(month_start) = 2026
    GROUP BY ALL
), history AS (
    SELECT societe, marche, month(datv) AS mois, count(*) / 7 AS mean
    FROM {{sales}}
    WHERE year(datv) BETWEEN 2019 AND 2025
    GROUP BY ALL
)
SELECT societe, scenario, marche, month_start,
       greatest(round(coalesce(0.6 * seasonal_ar + 0.4 * trend, seasonal_ar, trend, mean), 12), 0) AS blended,
       CASE WHEN seasonal_ar + trend IS NOT NULL THEN 'both' WHEN seasonal_ar IS NOT NULL THEN 'seasonal_ar'
            WHEN trend IS NOT NULL THEN 'trend' ELSE 'history' END AS basis
FROM months LEFT JOIN history USING (societe, marche, mois)
