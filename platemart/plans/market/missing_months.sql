WITH spans AS (
    SELECT series_kind, series_name, list(month_start) AS seen,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS expected
    FROM {{market_and_company_months}}
    GROUP BY 1, 2
)
SELECT series_kind, series_name, expected AS month_start,
       NOT list_contains([year(month) FOR month IN seen], year(expected)) AS whole_year
FROM spans
WHERE NOT list_contains(seen, expected)
