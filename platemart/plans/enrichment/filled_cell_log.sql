-- Every cell in which the enriched register differs from the row after its lookups.
WITH enriched AS {{enrich_registrations}},
old_texts AS (
    SELECT reg_id, column_name, old_text
    FROM (SELECT *, typ_com AS modele
          FROM registrations
          JOIN {{market_type_resolution}} USING (reg_id)
          JOIN {{segment_two_pass_lookup}} USING (reg_id)
          JOIN {{brand_group_resolution}} USING (reg_id))
    UNPIVOT INCLUDE NULLS (old_text FOR column_name IN (
        cd_typ_cons, marque, modele, usage_veh, ville, energie, societe, type_marche, segment, sous_segment,
        pays_dorigine, continent, groupe, distributeur))
), new_texts AS (
    SELECT reg_id, column_name, new_text
    FROM enriched
    UNPIVOT (new_text FOR column_name IN (
        cd_typ_cons, marque, modele, usage_veh, ville, energie, societe, type_marche, segment, sous_segment,
        pays_dorigine, continent, groupe, distributeur))
), numbers AS (
    SELECT reg_id, unnest([
        {column_name: 'genre', old_text: r.cd_genre, old_number: NULL::DOUBLE, new_number: e.genre},
        {column_name: 'cd_ville', old_text: r.cd_ville, old_number: NULL, new_number: e.cd_ville},
        {column_name: 'puissance', old_text: NULL, old_number: r.puissance, new_number: e.puissance},
        {column_name: 'im_ri', old_text: NULL, old_number: r.im_ri, new_number: e.im_ri}], recursive := true)
    FROM registrations r JOIN enriched e USING (reg_id)
)
SELECT reg_id, column_name, 'mode' AS fill_rule, old_text, NULL::DOUBLE AS old_number, new_text,
       NULL::DOUBLE AS new_number, NULL::DATE AS new_date
FROM old_texts JOIN new_texts USING (reg_id, column_name)
WHERE old_text IS DISTINCT FROM new_text
UNION ALL
SELECT reg_id, column_name, if(column_name = 'puissance', 'median', 'mode'), old_text, old_number, NULL, new_number, NULL
FROM numbers
WHERE new_number IS DISTINCT FROM
      coalesce(old_number, try_cast(regexp_extract(old_text, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE))
UNION ALL
SELECT reg_id, 'date_mec', 'datv', NULL, NULL, NULL, NULL, e.date_mec
FROM registrations r JOIN enriched e USING (reg_id)
WHERE r.date_mec IS DISTINCT FROM e.date_mec
