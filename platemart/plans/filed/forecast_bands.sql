WITH months AS (
    SELECT societe, month_start, forecast,
           stddev_pop(coalesce(sold, 0) - forecast) FILTER (year(month_start) = 2025) OVER (PARTITION BY societe)
               AS deviation
    FROM {{company_forecasts}} LEFT JOIN {{company_sales}} USING (societe, month_start)
    WHERE scenario = 'baseline'
)
SELECT societe, month_start, forecast, if(deviation >= 1e-9, deviation, 1) AS sigma,
       greatest(forecast - 1.28 * sigma, 0) AS lower80, forecast + 1.28 * sigma AS upper80,
       greatest(forecast - 1.96 * sigma, 0) AS lower95, forecast + 1.96 * sigma AS upper95
FROM months
WHERE year(month_start) = 2026
