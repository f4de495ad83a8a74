SELECT reg_id, datv, im_ri,
       nullif(COLUMNS('^(cd_typ_cons|marque|typ_com|cd_genre|march|usage_veh|energie|cd_ville|ville|societe)$'), ''),
       puissance, ptac, pvid, cyl, place_assise, date_mec, nullif(gps_coords, '') AS gps_coords,
       year(datv)::INT AS annee
FROM registrations
