WITH indicators AS {{macro_indicators_monthly}},
grid AS (
    SELECT sheet_name, unnest((SELECT list(months) FROM {{sales_months}} months), recursive := true)
    FROM indicators
    GROUP BY 1
)
SELECT sheet_name, month_start, total,
       coalesce(last_value(COLUMNS('pib_index|inflation|taux_') IGNORE NULLS) OVER (sheet ROWS UNBOUNDED PRECEDING),
                first_value(COLUMNS('pib_index|inflation|taux_') IGNORE NULLS)
                    OVER (sheet ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
FROM grid LEFT JOIN indicators USING (sheet_name, month_start)
WINDOW sheet AS (PARTITION BY sheet_name ORDER BY month_start)
