WITH looked_up AS (
    SELECT *
    FROM registrations
    JOIN {{market_type_resolution}} USING (reg_id)
    JOIN {{segment_two_pass_lookup}} USING (reg_id)
    JOIN {{brand_group_resolution}} USING (reg_id)
), cells AS (
    SELECT reg_id, name, value
    FROM looked_up
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        cd_typ_cons, marque, typ_com, usage_veh, ville, energie, societe, type_marche, segment, sous_segment,
        pays_dorigine, continent, groupe, distributeur))
)
SELECT reg_id, datv, filled['cd_typ_cons'] AS cd_typ_cons, im_ri, filled['marque'] AS marque,
       filled['typ_com'] AS modele, genre, filled['usage_veh'] AS usage_veh, cd_ville, filled['ville'] AS ville,
       filled['energie'] AS energie, puissance, filled['type_marche'] AS type_marche, filled['societe'] AS societe,
       date_mec, year(datv)::INT AS annee, month(datv)::INT AS mois, strftime(datv, '%Y-%m') AS annee_mois,
       filled['segment'] AS segment, filled['sous_segment'] AS sous_segment, filled['pays_dorigine'] AS pays_dorigine,
       filled['continent'] AS continent, filled['groupe'] AS groupe, filled['distributeur'] AS distributeur
FROM (SELECT reg_id, datv FROM registrations)
JOIN {{filled_cells}} USING (reg_id)
JOIN {{numeric_value_fill}} USING (reg_id)
