WITH forecasts AS (SELECT * FROM {{company_forecasts}} WHERE month_start BETWEEN '2026-01-01' AND '2026-06-30'),
totals AS (
    SELECT societe, scenario, round(sum(forecast), 6) AS exact, round_even(exact, 0)::BIGINT AS s1_total
    FROM {{scenario_months}}
    GROUP BY 1, 2
)
SELECT totals.societe, totals.scenario, totals.s1_total, totals.s1_total - baseline.s1_total AS diff_abs,
       100 * diff_abs / nullif(baseline.exact, 0) AS diff_pct
FROM totals LEFT JOIN totals baseline ON baseline.societe = totals.societe AND baseline.scenario = 'baseline'
