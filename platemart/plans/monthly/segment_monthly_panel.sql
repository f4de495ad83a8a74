WITH sold AS (
    SELECT month_start, unnest(['segment', 'sous_segment']) AS dimension, unnest([segment, sous_segment]) AS category
    FROM {{segmented_sales}}
), grid AS (
    SELECT dimension, category,
           (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, category))::INT AS category_rank,
           unnest((SELECT list(months) FROM {{sales_months}} months), recursive := true)
    FROM sold
    GROUP BY 1, 2
)
SELECT dimension, category, month_start, count(sold.category) AS vol, total, if(total = 0, 0, vol / total) AS share,
       category_rank
FROM grid LEFT JOIN sold USING (dimension, category, month_start)
GROUP BY dimension, category, month_start, total, category_rank
