WITH months AS (
    SELECT societe, month_start, coalesce(max(sold), 0) AS actual,
           sum(prevision) FILTER (model_name = 'seasonal_ar') AS pred_seasonal_ar,
           sum(prevision) FILTER (model_name = 'trend') AS pred_trend,
           sum(prevision) FILTER (model_name = 'boosted') AS pred_boosted,
           list_avg([pred_seasonal_ar, pred_trend, pred_boosted]) AS pred_ensemble,
           round(abs(pred_ensemble - actual) / nullif(actual, 0), 9) AS rel_error
    FROM {{current_figures}} LEFT JOIN {{company_sales}} USING (societe, month_start)
    WHERE scenario = 'baseline' AND year(month_start) = 2025 AND model_name IN ('seasonal_ar', 'trend', 'boosted')
    GROUP BY 1, 2
)
SELECT *,
       CASE WHEN rel_error < 0.10 THEN 'good' WHEN rel_error < 0.15 THEN 'fair' WHEN actual > 0 THEN 'poor' END
           AS error_band,
       row_number() OVER (PARTITION BY societe ORDER BY month_start DESC) <= 6 AS is_recent
FROM months
