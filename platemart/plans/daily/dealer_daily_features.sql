WITH sold AS {{sales}},
spans AS (
    SELECT societe AS name, unnest(generate_series(min(datv), max(datv), INTERVAL 1 DAY))::DATE AS jour
    FROM sold
    WHERE societe IS NOT NULL
    GROUP BY societe
), series AS (
    SELECT name, jour, count(datv) AS raw_ventes
    FROM spans LEFT JOIN sold ON societe = name AND datv = jour
    GROUP BY 1, 2
)
SELECT name AS societe, * EXCLUDE (name) FROM {{featured_series}}
