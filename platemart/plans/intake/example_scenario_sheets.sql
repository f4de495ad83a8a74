WITH examples AS (
    SELECT *, unnest(range(90)) AS step
    FROM (VALUES ('baseline', 1, 1), ('optimiste', 1.03, 0.9), ('prudent', 0.98, 1.15)) AS f(sheet_name, growth, prices)
)
SELECT sheet_name, (DATE '2019-01-01' + to_months(step))::DATE AS month_start,
       ((100 + 0.5 * step) * growth)::DOUBLE AS pib_index, ((6 + 0.01 * step) * prices)::DOUBLE AS inflation,
       true AS is_example
FROM examples
UNION ALL
SELECT sheet_name, month_start, pib_index, inflation, false
FROM {{macro_indicators_monthly}}
WHERE lower(trim(sheet_name, E' \t\n\r')) NOT IN ('baseline', 'optimiste', 'prudent')
