WITH items AS {{sale_items}}
SELECT (row_number() OVER (ORDER BY lift DESC, confidence DESC, support DESC, antecedent, consequent))::INT
           AS rule_rank,
       antecedent, consequent, support, confidence, lift
FROM {{itemset_rules}}
WHERE support >= 0.05 AND confidence >= 0.3 AND lift > 1
  AND list_has_any(members, ['marque=VELMORA', 'marque=ORVANTE', 'marque=ZUKARIS'])
QUALIFY rule_rank <= 3
