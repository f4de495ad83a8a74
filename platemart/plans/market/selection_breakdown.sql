WITH labels AS (
    SELECT unnest(['marche', 'marque', 'ville', 'energie', 'continent', 'segment']) AS dimension,
           unnest([marche, marque_label, ville_label, energie_label, continent_label, nullif(segment, 'UNKNOWN')])
               AS label
    FROM {{segmented_sales}} LEFT JOIN {{brand_continents}} USING (marque_label)
)
SELECT dimension,
       (row_number() OVER (PARTITION BY dimension ORDER BY label IS NULL, count(*) DESC, label))::INT AS rank_no,
       label, count(*) AS ventes, 100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share_pct
FROM labels
GROUP BY dimension, label
QUALIFY label IS NOT NULL
