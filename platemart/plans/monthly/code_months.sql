-- Every type code on every month of the sales history.
WITH counts AS (
    SELECT cd_typ_cons_label AS cd_typ_cons, month_start, count(*) AS n
    FROM {{sales}}
    WHERE cd_typ_cons_label IS NOT NULL
    GROUP BY 1, 2
), grid AS (
    SELECT cd_typ_cons, unnest((SELECT list(months) FROM {{sales_months}} months), recursive := true)
    FROM counts
    GROUP BY 1
)
SELECT grid.*, coalesce(n, 0) AS vol, coalesce(n / total, 0) AS share
FROM grid LEFT JOIN counts USING (cd_typ_cons, month_start)
