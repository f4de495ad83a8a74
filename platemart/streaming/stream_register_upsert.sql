SELECT reg_id, delivery_id, datv, im_ri, cd_typ_cons, marque, march, ville, societe, puissance, n_versions
FROM {{current_deliveries}}
JOIN (
    SELECT reg_id, count(DISTINCT delivery_id) AS n_versions FROM registration_feed WHERE datv IS NOT NULL GROUP BY 1
) USING (reg_id)
