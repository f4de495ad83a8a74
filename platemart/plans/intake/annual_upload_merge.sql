WITH delivered AS {{current_deliveries}}
SELECT reg_id, datv, im_ri, cd_typ_cons, marque, march, ville, societe, puissance,
       CASE WHEN reg_id IN (SELECT reg_id FROM registrations) THEN 'updated' ELSE 'inserted' END AS change_kind,
       delivery_id
FROM delivered
UNION ALL
SELECT reg_id, datv, im_ri, cd_typ_cons, marque, march, ville, societe, puissance, 'kept', NULL
FROM registrations ANTI JOIN delivered USING (reg_id)
