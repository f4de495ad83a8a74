WITH counts AS (
    SELECT societe, datv AS jour, count(*) AS observed FROM {{sales}} WHERE societe IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT societe, unnest((SELECT list(jour) FROM {{sales_days}})) AS jour FROM counts GROUP BY societe
)
SELECT grid.societe, grid.jour, if(earlier.jour = grid.jour, earlier.observed, NULL) AS observed,
       if(earlier.jour = grid.jour, earlier.observed, 0) AS zero_filled,
       coalesce(earlier.observed, 0) AS forward_filled,
       coalesce((earlier.observed * (later.jour - grid.jour) + later.observed * (grid.jour - earlier.jour))
                / (later.jour - earlier.jour), earlier.observed, 0) AS interpolated
FROM grid
ASOF LEFT JOIN counts earlier ON earlier.societe = grid.societe AND grid.jour >= earlier.jour
ASOF LEFT JOIN counts later ON later.societe = grid.societe AND grid.jour < later.jour
