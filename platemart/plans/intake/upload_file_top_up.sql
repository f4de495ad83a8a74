SELECT (SELECT coalesce(max(reg_id), 0) FROM registrations) + row_number() OVER (ORDER BY row_id) AS reg_id,
       days[1] AS datv, labels[2] AS marque, labels[1] AS cd_typ_cons, labels[4] AS cd_genre, type_marche,
       lines.ventes - held AS ventes, file_name, sheet_name
FROM {{matched_upload_lines}} AS lines
WHERE abs(lines.ventes - held) >= 1e-9
