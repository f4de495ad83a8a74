WITH items AS (SELECT * FROM {{sale_items}} WHERE item NOT LIKE 'marque=%')
SELECT antecedent, consequent, support, confidence, lift
FROM {{itemset_rules}}
WHERE support >= 0.05 AND confidence >= 0.3 AND lift > 1
