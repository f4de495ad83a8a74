-- Every set of up to three items in the enclosing query's table "items" (basket, item), counted basket by basket.
WITH RECURSIVE held AS (
    SELECT basket, [item] AS members FROM items WHERE item IS NOT NULL
    UNION ALL
    SELECT basket, members || [item] FROM held JOIN items USING (basket) WHERE len(members) < 3 AND item > members[-1]
)
SELECT members, count(*) AS n, (SELECT count(DISTINCT basket) FROM items) AS n_all FROM held GROUP BY 1
