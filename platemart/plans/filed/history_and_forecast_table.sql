WITH future AS (
    SELECT societe, marche, month_start, 'forecast' AS phase, greatest(round(forecast, 12), 0) AS ventes
    FROM {{market_forecasts}}
    WHERE scenario = 'baseline' AND year(month_start) = 2026
), grid AS (
    SELECT societe, marche,
           unnest(generate_series(DATE '2019-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM future
    GROUP BY 1, 2
)
SELECT *, 0.9 * ventes AS lower80, 1.1 * ventes AS upper80, 0.8 * ventes AS lower95, 1.2 * ventes AS upper95
FROM future
UNION ALL BY NAME
SELECT societe, marche, month_start, count(datv) AS ventes,
       CASE year(month_start) WHEN 2025 THEN 'test' WHEN 2024 THEN 'validation' ELSE 'history' END AS phase
FROM grid LEFT JOIN {{sales}} USING (societe, marche, month_start)
GROUP BY 1, 2, 3
