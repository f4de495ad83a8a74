WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY societe, year(datv), quarter(datv)) AS basket, typ_com_label AS model
    FROM {{sales}}
    WHERE societe IS NOT NULL AND typ_com_label IS NOT NULL
), sized AS (
    SELECT *, max(basket) OVER () AS n_all, count(*) OVER (PARTITION BY model) AS n_model FROM held
), frequent AS (
    SELECT * FROM sized WHERE 100 * n_model >= 3 * n_all
), antecedents AS (
    SELECT a.basket, a.model AS antecedent_1, if(a.model = b.model, '', b.model) AS antecedent_2,
           count(*) OVER (PARTITION BY a.model, b.model) AS n_given
    FROM frequent a JOIN frequent b ON a.basket = b.basket AND a.model <= b.model
    QUALIFY 100 * n_given >= 3 * a.n_all
), supported AS (
    SELECT antecedent_1, antecedent_2, model AS consequent, n_given, n_model, n_all, count(*) AS n_baskets
    FROM antecedents JOIN frequent USING (basket)
    WHERE model NOT IN (antecedent_1, antecedent_2)
    GROUP BY ALL
    HAVING 100 * n_baskets >= 3 * n_all
)
SELECT antecedent_1, antecedent_2, consequent, n_baskets, n_baskets / n_all AS support,
       n_baskets / n_given AS confidence, n_baskets * n_all / (n_given * n_model) AS lift
FROM supported
WHERE 100 * n_baskets * n_all > 101 * n_given * n_model
  AND 100 * n_baskets >= n_given * (SELECT if(bool_or(100 * n_baskets >= 35 * n_given), 35, 20) FROM supported)
