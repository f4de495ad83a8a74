-- Features of the enclosing query's table "series" (name, jour, raw_ventes).
WITH averaged AS (
    SELECT *,
           avg(raw_ventes) OVER (days ROWS 6 PRECEDING) AS ventes_ma7,
           avg(raw_ventes) OVER (days ROWS 29 PRECEDING) AS ventes_ma30,
           avg(raw_ventes) OVER (days ROWS 89 PRECEDING) AS ventes_ma90,
           quantile_cont(raw_ventes, 0.25) OVER (PARTITION BY name) AS q1,
           quantile_cont(raw_ventes, 0.75) OVER (PARTITION BY name) AS q3
    FROM series
    WINDOW days AS (PARTITION BY name ORDER BY jour)
), repaired AS (
    SELECT * EXCLUDE (q1, q3),
           raw_ventes NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier,
           if(is_outlier, ventes_ma7, raw_ventes) AS ventes
    FROM averaged
)
SELECT *, lag(ventes, 1) OVER in_order AS ventes_lag1, lag(ventes, 7) OVER in_order AS ventes_lag7,
       lag(ventes, 30) OVER in_order AS ventes_lag30, lag(ventes, 90) OVER in_order AS ventes_lag90,
       lead(ventes) OVER in_order AS ventes_jour_suivant
FROM repaired
WINDOW in_order AS (PARTITION BY name ORDER BY jour)
