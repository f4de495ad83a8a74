WITH edges AS (
    SELECT *, (row_number() OVER (ORDER BY lift DESC, confidence DESC, support DESC, antecedent, consequent))::INT
              AS rule_rank
    FROM {{registration_rules}}
    QUALIFY rule_rank <= 15
), mentions AS (
    SELECT unnest([antecedent, consequent]) AS text, unnest([2 * rule_rank, 2 * rule_rank + 1]) AS place FROM edges
), nodes AS (
    SELECT text, (row_number() OVER (ORDER BY min(place)))::INT AS node FROM mentions GROUP BY 1
)
SELECT rule_rank, antecedent, consequent, source.node AS source_node, target.node AS target_node, lift
FROM edges JOIN nodes source ON source.text = antecedent JOIN nodes target ON target.text = consequent
