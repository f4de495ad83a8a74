WITH counts AS (
    SELECT date_trunc('month', datv)::DATE AS month_start, count(*) AS actual
    FROM {{current_deliveries}}
    WHERE im_ri = 10 AND (march IS NULL OR regexp_matches(upper(march), 'VP|VU'))
    GROUP BY ALL
), filed AS (
    SELECT month_start, sum(forecast) AS total FROM {{company_forecasts}} WHERE scenario = 'baseline' GROUP BY ALL
), months AS (
    SELECT counts.*, coalesce(last_value(total IGNORE NULLS) OVER (ORDER BY month_start), 0) AS forecast
    FROM counts LEFT JOIN filed USING (month_start)
)
SELECT *, round(forecast - actual, 12) AS gap,
       (row_number() OVER (ORDER BY round(abs(gap), 6) DESC, month_start))::INT AS gap_rank,
       100 * avg(abs(gap) / actual) OVER () AS mape, round(avg(gap) OVER (), 12) AS bias
FROM months
