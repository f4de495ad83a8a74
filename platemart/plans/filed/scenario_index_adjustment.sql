WITH sheets AS (
    SELECT sheet_name, 'baseline' AS scenario,
           coalesce(arg_max(pib_index, month_start) FILTER (year(month_start) < 2026) / 100, 1) AS multiplier
    FROM {{macro_indicators_monthly}}
    WHERE is_scenario
    GROUP BY 1
)
SELECT societe, sheet_name, month_start, multiplier, forecast * multiplier AS prev_total,
       0.78 * prev_total AS prev_vp, 0.22 * prev_total AS prev_vu
FROM {{company_forecasts}} JOIN sheets USING (scenario)
WHERE year(month_start) = 2026
