WITH sold AS (SELECT * FROM {{sales}} LEFT JOIN {{brand_continents}} USING (marque_label)),
by_year AS (SELECT unnest(['Tous', '2024-2025']) AS year_filter),
by_market AS (SELECT *, unnest(['Tous', 'VP', 'VU']) AS market_filter FROM by_year),
filters AS (SELECT *, unnest(['Tous', 'AFRIQUE', 'AMÉRIQUE', 'ASIE', 'EUROPE']) AS continent_filter FROM by_market),
selected AS (
    SELECT filters.*, datv, month_start, marque_label, (marche = 'VP')::INT AS is_vp,
           nullif(count(datv) OVER (PARTITION BY year_filter, market_filter, continent_filter, month_start), 0) AS n
    FROM filters
    LEFT JOIN sold ON (year_filter = 'Tous' OR year(datv) IN (2024, 2025))
                  AND market_filter IN ('Tous', marche) AND continent_filter IN ('Tous', continent_label)
)
SELECT year_filter, market_filter, continent_filter, count(datv) AS total,
       CASE WHEN total >= 1000000 THEN round(total * 0.000001, 1) || 'M'
            WHEN total >= 1000 THEN round(total * 0.001, 1) || 'K' ELSE total::TEXT END AS total_text,
       100 * total / (SELECT greatest(1, count(*)) FROM sold) - 100 AS vs_base_pct,
       count(DISTINCT marque_label) AS n_brands,
       first(month_start ORDER BY n DESC, month_start) AS peak_month,
       max(n) AS peak_sales,
       100 * avg(is_vp) AS vp_pct,
       100 * (coalesce(avg(is_vp) FILTER (year(datv) = 2025), 0) - coalesce(avg(is_vp) FILTER (year(datv) = 2024), 0))
           AS vp_delta_points
FROM selected
GROUP BY 1, 2, 3
