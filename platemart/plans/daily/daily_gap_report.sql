WITH sold AS {{sales}},
series AS (SELECT societe, unnest(['VP', 'VU']) AS marche FROM sold WHERE societe IS NOT NULL GROUP BY societe),
activity AS (
    SELECT societe, marche, (SELECT max(datv) - min(datv) + 1 FROM sold) AS n_days, count(DISTINCT datv) AS n_active
    FROM series LEFT JOIN sold USING (societe, marche)
    GROUP BY 1, 2
)
SELECT societe, marche, n_days, n_days - n_active AS n_missing, 100 * n_missing / n_days AS missing_pct,
       5 * n_missing > n_days AS warning
FROM activity
