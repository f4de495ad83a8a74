WITH kept AS (
    SELECT *, [try_cast(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE)
               FOR text IN texts] AS numbers
    FROM {{yearly_cells}}
    WHERE NOT is_repeat AND datv IS NOT NULL
)
SELECT row_number() OVER (ORDER BY row_id) AS reg_id, datv,
       texts[2] AS im_ri, texts[3] AS cd_typ_cons, texts[4] AS marque, texts[5] AS typ_com, texts[6] AS cd_genre,
       texts[7] AS march, texts[8] AS usage_veh, texts[9] AS energie, texts[10] AS cd_ville, texts[11] AS ville,
       texts[12] AS societe, numbers[13] AS puissance, numbers[14] AS ptac, numbers[15] AS pvid, numbers[16] AS cyl,
       numbers[17] AS place_assise, texts[18] AS date_mec, texts[19] AS gps_coords,
       year(datv)::INT AS annee, month(datv)::INT AS mois, strftime(datv, '%Y-%m') AS annee_mois
FROM kept
