SELECT *
FROM filed_forecasts
WHERE prevision IS NOT NULL
QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY societe, scenario, model_name, marche, month_start)
