SELECT societe, scenario, month_start, sum(forecast) AS forecast FROM {{market_forecasts}} GROUP BY ALL
