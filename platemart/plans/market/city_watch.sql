WITH cities AS (
    SELECT ville_label AS ville,
           count(*) FILTER (year(datv) = 2025) AS ventes_s1_2025, count(*) FILTER (year(datv) = 2024) AS ventes_s1_2024,
           100 * (ventes_s1_2025 - ventes_s1_2024) / nullif(ventes_s1_2024, 0) AS croissance_pct
    FROM {{sales}}
    WHERE ville_label IS NOT NULL AND year(datv) IN (2024, 2025) AND month(datv) <= 6
    GROUP BY 1
)
SELECT *, (row_number() OVER (ORDER BY ventes_s1_2025 DESC, croissance_pct DESC NULLS LAST, ville))::INT AS rank_no
FROM cities
