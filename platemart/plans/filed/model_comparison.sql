WITH filed AS (
    SELECT societe, model_name, month_start, sum(prevision) AS figure
    FROM {{current_figures}}
    WHERE scenario = 'baseline' AND year(month_start) IN (2024, 2025)
    GROUP BY ALL
), grid AS (
    SELECT societe, model_name,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM filed
    GROUP BY 1, 2
), predictions AS (
    SELECT societe, model_name, month_start, avg(coalesce(figure, 0)) AS predicted
    FROM grid LEFT JOIN filed USING (societe, model_name, month_start)
    GROUP BY societe, month_start, ROLLUP (model_name)
), scores AS (
    SELECT societe, model_name AS member,
           coalesce(100 * avg(abs(predicted - sold) / sold) FILTER (year(month_start) = 2024), 0) AS own_mape_val,
           coalesce(100 * avg(abs(predicted - sold) / sold) FILTER (year(month_start) = 2025), 0) AS mape_test,
           sqrt(avg((predicted - coalesce(sold, 0)) ^ 2) FILTER (year(month_start) = 2025)) AS rmse
    FROM predictions LEFT JOIN {{company_sales}} USING (societe, month_start)
    GROUP BY 1, 2
)
SELECT societe, coalesce(member, 'ensemble') AS model_name,
       if(member IS NULL, avg(own_mape_val) FILTER (member IS NOT NULL) OVER (PARTITION BY societe), own_mape_val)
           AS mape_val,
       mape_test, rmse,
       CASE WHEN round(mape_test, 6) < 15 THEN 'reached' WHEN round(mape_test, 6) < 20 OR member IS NULL THEN 'close'
            ELSE 'missed' END AS status
FROM scores
