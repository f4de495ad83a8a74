WITH sold AS {{sales}},
labels AS (SELECT unnest(['marque', 'ville']) AS dimension, unnest([marque_label, ville_label]) AS label FROM sold)
SELECT dimension, (row_number() OVER ranking)::INT AS rank_no, label, count(*) AS ventes,
       100 * count(*) / (SELECT count(*) FROM sold) AS share_pct,
       100 * sum(count(*)) OVER ranking / (SELECT count(*) FROM sold) AS cumulative_pct
FROM labels
WHERE label IS NOT NULL
GROUP BY dimension, label
WINDOW ranking AS (PARTITION BY dimension ORDER BY count(*) DESC, label)
QUALIFY rank_no <= 15
