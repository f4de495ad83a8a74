WITH cells AS (
    SELECT reg_id, name, value
    FROM registrations
    UNPIVOT INCLUDE NULLS (value FOR name IN (cd_typ_cons, marque, typ_com, usage_veh, ville, energie, societe))
)
SELECT reg_id, filled['cd_typ_cons'] AS cd_typ_cons, filled['marque'] AS marque, filled['typ_com'] AS typ_com,
       filled['usage_veh'] AS usage_veh, filled['ville'] AS ville, filled['energie'] AS energie,
       filled['societe'] AS societe, n_filled
FROM {{filled_cells}}
