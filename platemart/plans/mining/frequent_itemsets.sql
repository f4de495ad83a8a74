WITH items AS {{sale_items}}
SELECT array_to_string(members, ' + ') AS itemset, len(members)::INT AS n_items, n AS n_sales, n / n_all AS support
FROM {{itemset_counts}}
WHERE 100 * n >= 3 * n_all
