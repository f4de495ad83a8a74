WITH counts AS (SELECT societe, marche, month_start, count(*) AS sold FROM {{sales}} GROUP BY ALL),
errors AS (
    SELECT *, coalesce(sold, 0) AS actual, prevision - actual AS miss
    FROM {{current_figures}} LEFT JOIN counts USING (societe, marche, month_start)
    WHERE scenario = 'baseline' AND year(month_start) = 2025
)
SELECT societe, model_name, marche, count(*) AS n_months,
       avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, round(avg(miss), 12) AS bias,
       coalesce(100 * avg(2 * abs(miss) / nullif(abs(prevision) + actual, 0)), 0) AS smape,
       coalesce(100 * avg(abs(miss) / nullif(actual, 0)), 0) AS mape
FROM errors
GROUP BY ALL
