WITH keyed AS (
    SELECT reg_id, datv, im_ri, upper(trim(COLUMNS('^(march|marque|energie|ville)$'), E' \t\n\r')) FROM registrations
)
SELECT min(reg_id) AS reg_id, datv, im_ri, march, marque, energie, ville, count(*)::DOUBLE AS ventes, count(*) AS n_rows
FROM keyed
GROUP BY ALL
