WITH counts AS (
    SELECT societe, month_start, (sum(count(*)) OVER (PARTITION BY societe ORDER BY month_start))::BIGINT AS ytd_actual
    FROM {{delivered_sales}}
    WHERE societe IS NOT NULL AND year(datv) = 2026
    GROUP BY 1, 2
), planned AS (
    SELECT societe, month_start, sum(forecast) OVER (PARTITION BY societe ORDER BY month_start) AS ytd_forecast
    FROM {{company_forecasts}}
    WHERE scenario = 'baseline' AND year(month_start) = 2026
)
SELECT counts.*, ytd_forecast, round(abs(ytd_forecast - ytd_actual) / ytd_actual, 9) >= 0.15 AS alert
FROM counts ASOF LEFT JOIN planned USING (societe, month_start)
