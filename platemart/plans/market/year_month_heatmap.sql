WITH months AS (
    SELECT coalesce(marche, 'Tous') AS scope, year(datv)::INT AS annee, 'mois_' || month(datv) AS mois, count(*) AS n
    FROM {{sales}}
    GROUP BY annee, mois, ROLLUP (marche)
), cells AS (
    SELECT scope AS marche, annee, coalesce(mois, 'total') AS name, sum(n) AS n
    FROM months
    GROUP BY scope, annee, ROLLUP (mois)
)
SELECT marche, annee, coalesce(COLUMNS('mois_|total'), 0)::BIGINT
FROM cells
PIVOT (sum(n) FOR name IN (mois_1, mois_2, mois_3, mois_4, mois_5, mois_6, mois_7, mois_8, mois_9, mois_10, mois_11,
                           mois_12, total))
