WITH outlook AS (
    SELECT societe, coalesce(sum(forecast) FILTER (marche = 'VP'), 0) AS prev_vp,
           coalesce(sum(forecast) FILTER (marche = 'VU'), 0) AS prev_vu
    FROM {{market_forecasts}}
    WHERE scenario = 'baseline' AND month_start BETWEEN '2026-01-01' AND '2026-06-30'
    GROUP BY 1
), cities AS (
    SELECT societe, ville_label AS top_city, count(*) FILTER (year(datv) = 2025) AS top_city_sales,
           100 * top_city_sales / nullif(count(*) FILTER (year(datv) = 2024), 0) - 100 AS top_city_growth_pct
    FROM {{sales}}
    WHERE ville_label IS NOT NULL AND month(datv) <= 6
    GROUP BY 1, 2
    HAVING top_city_sales > 0
)
SELECT societe, prev_vp + prev_vu AS prev_total, prev_vp, prev_vu, top_city, top_city_sales, top_city_growth_pct
FROM outlook LEFT JOIN cities USING (societe)
QUALIFY row_number() OVER (
    PARTITION BY societe ORDER BY top_city_sales DESC, top_city_growth_pct DESC NULLS LAST, top_city) = 1
