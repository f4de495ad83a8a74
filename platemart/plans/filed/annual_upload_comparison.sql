WITH counts AS (
    SELECT societe, month_start, count(*) AS actual FROM {{delivered_sales}} WHERE societe IS NOT NULL GROUP BY ALL
), months AS (
    SELECT counts.*,
           coalesce(last_value(filed.forecast IGNORE NULLS) OVER (PARTITION BY societe ORDER BY month_start), 0)
               AS forecast
    FROM counts
    LEFT JOIN (SELECT * FROM {{company_forecasts}} WHERE scenario = 'baseline') filed USING (societe, month_start)
)
SELECT *, round(forecast - actual, 12) AS gap,
       (row_number() OVER (company ORDER BY round(abs(gap), 6) DESC, month_start))::INT AS gap_rank,
       100 * avg(abs(gap) / actual) OVER company AS mape, round(avg(gap) OVER company, 12) AS bias
FROM months
WINDOW company AS (PARTITION BY societe)
