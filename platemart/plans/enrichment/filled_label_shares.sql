WITH fills AS MATERIALIZED (
    SELECT reg_id, column_name, new_text FROM {{filled_cell_log}} WHERE new_text IS NOT NULL
), labels AS (
    SELECT DISTINCT column_name, upper(trim(new_text, E' \t\n\r')) AS label FROM fills
), cells AS (
    SELECT reg_id, year(datv)::INT AS annee, column_name, upper(trim(cell, E' \t\n\r')) AS cell_key
    FROM {{enrich_registrations}}
    UNPIVOT (cell FOR column_name IN (
        cd_typ_cons, marque, modele, usage_veh, ville, energie, societe, type_marche, segment, sous_segment,
        pays_dorigine, continent, groupe, distributeur))
)
SELECT annee, column_name, label,
       (count(*) FILTER (new_text IS NULL AND cell_key = label))::DOUBLE AS observed,
       count(new_text)::DOUBLE AS filled,
       avg((cell_key = label)::INT) AS published_share,
       avg((cell_key = label)::INT) FILTER (new_text IS NULL) AS observed_share
FROM cells JOIN labels USING (column_name) LEFT JOIN fills USING (reg_id, column_name)
GROUP BY ALL
HAVING filled > 0
