SELECT reg_id, datv, im_ri, marque, ville, register.marche, COLUMNS('^ventes')
FROM {{labelled_registrations}} register
LEFT JOIN {{prepare_daily_features}} daily ON jour = datv AND daily.marche = register.marche
