SELECT min(reg_id) AS reg_id, datv, im_ri, cd_typ_cons, marque, typ_com, cd_genre, march, usage_veh, energie, cd_ville,
       ville, societe, puissance, ptac, pvid, cyl, place_assise, date_mec, gps_coords, count(*) AS n_entries
FROM registrations
GROUP BY ALL
