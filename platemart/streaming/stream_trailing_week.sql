SELECT ville, jour, count(*) AS ventes_7d, count(*) / 7 AS ventes_ma7
FROM (SELECT ville_label AS ville, datv + unnest(range(7))::INT AS jour FROM {{delivered_sales}})
WHERE ville IS NOT NULL
GROUP BY ALL
