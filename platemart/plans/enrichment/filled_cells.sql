-- The enclosing query's table "cells" (reg_id, name, value), with each missing value replaced by its column's mode.
WITH judged AS (
    SELECT *, coalesce(upper(trim(value, E' \t\n\r')), '')
              IN ('', 'NAN', 'NONE', 'NULL', '0', '0.0', 'UNKNOWN', 'VIDE', '(VIDE)') AS missing
    FROM cells
), modes AS (
    SELECT name, value AS typical
    FROM judged
    WHERE NOT missing
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) = 1
)
SELECT reg_id,
       map(list(name), list(if(missing, coalesce(typical, value), value))) AS filled,
       count(typical) FILTER (missing)::INT AS n_filled
FROM judged LEFT JOIN modes USING (name)
GROUP BY 1
