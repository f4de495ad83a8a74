-- Each scenario of a company in the enclosing query's table "forecasts", on all of the company's months.
WITH grid AS (
    SELECT *
    FROM (SELECT DISTINCT societe, scenario FROM forecasts)
    JOIN (SELECT DISTINCT societe, month_start FROM forecasts) USING (societe)
)
SELECT grid.*, coalesce(forecast, 0) AS forecast
FROM grid ASOF LEFT JOIN forecasts USING (societe, scenario, month_start)
