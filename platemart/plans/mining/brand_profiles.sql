WITH sold AS (
    SELECT marque_label AS marque, month(datv) AS mois, marche AS type_dominant, energie_label AS energie,
           continent_label AS continent, nullif(segment, 'UNKNOWN') AS segment
    FROM {{segmented_sales}} LEFT JOIN {{brand_continents}} USING (marque_label)
    WHERE marque_label IS NOT NULL
), months AS (
    SELECT marque, mois, count(type_dominant) AS n
    FROM (SELECT marque, unnest(range(1, 13)) AS mois FROM sold GROUP BY 1) LEFT JOIN sold USING (marque, mois)
    GROUP BY 1, 2
), patterns AS (
    SELECT marque, sum(n)::BIGINT AS total, avg(n) AS moyenne, stddev_samp(n) AS ecart_type, ecart_type / moyenne AS cv,
           first(mois ORDER BY n DESC, mois)::INT AS pic_mois, max(n) / total AS pic_share,
           round(regr_slope(n, mois), 13) AS pente, list(n ORDER BY mois) AS counts
    FROM months
    GROUP BY 1
), commonest AS (
    SELECT marque, trait, value
    FROM sold UNPIVOT (value FOR trait IN (type_dominant, energie, continent, segment))
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY marque, trait ORDER BY count(*) DESC, value) = 1
), traits AS (
    SELECT * FROM commonest PIVOT (max(value) FOR trait IN (type_dominant, energie, continent, segment))
)
SELECT patterns.* EXCLUDE (counts), coalesce(COLUMNS('type_dominant|energie|continent|segment'), 'Inconnu'),
       counts[1] AS mois_1, counts[2] AS mois_2, counts[3] AS mois_3, counts[4] AS mois_4,
       counts[5] AS mois_5, counts[6] AS mois_6, counts[7] AS mois_7, counts[8] AS mois_8,
       counts[9] AS mois_9, counts[10] AS mois_10, counts[11] AS mois_11, counts[12] AS mois_12
FROM patterns JOIN traits USING (marque)
