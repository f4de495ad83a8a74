WITH days AS (
    SELECT jour || marche AS basket, marche AS "TYPE_MARCHE", saison AS "SAISON", ventes_niveau AS "VENTES_NIVEAU",
           est_ramadan AS "EST_RAMADAN", (isodow(jour) >= 6)::INT AS "EST_WEEKEND",
           (month(jour) BETWEEN 7 AND 9)::INT AS "EST_VACANCES_SCOLAIRES",
           (day(jour) >= 25)::INT AS "EST_FIN_MOIS", (day(jour) <= 5)::INT AS "EST_DEBUT_MOIS"
    FROM {{prepare_daily_features}} JOIN {{daily_sales_levels}} USING (jour, marche)
), items AS (
    SELECT basket, name || '=' || value AS item
    FROM (SELECT COLUMNS(*)::TEXT FROM days) UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (basket))))
    QUALIFY count(DISTINCT value) OVER (PARTITION BY name) > 1
), rules AS (
    SELECT *
    FROM {{itemset_rules}}
    WHERE n_implied = 1 AND support >= 0.03
    QUALIFY confidence >= if(max(confidence) OVER () >= 0.35, 0.35, 0.2) AND lift > 1.01
)
SELECT (row_number() OVER (ORDER BY lift DESC, confidence DESC, support DESC, antecedent, consequent))::INT
           AS rule_rank,
       antecedent, consequent, support, confidence, lift
FROM rules
QUALIFY rule_rank <= 15
