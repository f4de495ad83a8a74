WITH days AS (
    SELECT jour, marche, ventes, quantile_cont(ventes, [0, 0.25, 0.5, 0.75, 1]) OVER () AS edges,
           count(DISTINCT ventes) OVER () AS n_values
    FROM {{prepare_daily_features}}
)
SELECT jour, marche, ventes,
       CASE WHEN month(jour) IN (12, 1, 2) THEN 'hiver' WHEN month(jour) <= 5 THEN 'printemps'
            WHEN month(jour) <= 8 THEN 'ete' ELSE 'automne' END AS saison,
       CASE WHEN n_values < 4 OR list_unique(edges) < 5 THEN NULL
            WHEN ventes <= edges[2] THEN 'faible' WHEN ventes <= edges[3] THEN 'moyen'
            WHEN ventes <= edges[4] THEN 'eleve' ELSE 'tres_eleve' END AS ventes_niveau
FROM days
