WITH vehicles AS (SELECT continent_label FROM {{new_vehicles}} LEFT JOIN {{brand_continents}} USING (marque_label))
SELECT continent_label AS continent, count(*) AS ventes, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       (SELECT 100 * count(continent_label) / count(*) FROM vehicles) AS coverage_pct
FROM vehicles
WHERE continent_label IS NOT NULL
GROUP BY 1
