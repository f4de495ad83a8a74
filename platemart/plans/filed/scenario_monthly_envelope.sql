WITH forecasts AS (
    SELECT * FROM {{company_forecasts}}
    WHERE year(month_start) = 2026 AND scenario IN ('baseline', 'optimiste', 'prudent')
)
SELECT societe, month_start,
       max(forecast) FILTER (scenario = 'baseline') AS total_baseline,
       max(forecast) FILTER (scenario = 'optimiste') AS total_optimiste,
       max(forecast) FILTER (scenario = 'prudent') AS total_prudent,
       min(forecast) AS lowest, max(forecast) AS highest
FROM {{scenario_months}}
GROUP BY 1, 2
