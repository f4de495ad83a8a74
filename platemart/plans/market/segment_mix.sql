WITH categories AS (
    SELECT unnest(['segment', 'sous_segment']) AS dimension, unnest([segment, sous_segment]) AS name
    FROM {{segmented_sales}}
), ranked AS (
    SELECT dimension, name, count(*) AS n, count(*) OVER (PARTITION BY dimension) AS n_categories,
           row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, name) AS place
    FROM categories
    GROUP BY 1, 2
)
SELECT dimension, least(place, 6)::INT AS slice_no, if(n_categories > 6 AND place > 5, 'Autres', name) AS category,
       sum(n)::BIGINT AS ventes, 100 * sum(n) / sum(sum(n)) OVER (PARTITION BY dimension) AS share_pct
FROM ranked
GROUP BY 1, 2, 3
