WITH quartiles AS (
    SELECT *, quantile_cont(ventes, 0.25) OVER series AS q1, quantile_cont(ventes, 0.75) OVER series AS q3
    FROM {{market_and_company_months}}
    WINDOW series AS (PARTITION BY series_kind, series_name)
)
SELECT series_kind, series_name, month_start, ventes,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       ventes NOT BETWEEN lower_fence AND upper_fence AS is_outlier
FROM quartiles
