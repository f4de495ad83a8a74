WITH lines AS (
    SELECT row_id, file_name, sheet_name, datv, texts, list_position(header, 'VENTES') AS volume_at,
           try_cast(regexp_extract(cells[volume_at], '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE) AS volume
    FROM {{yearly_cells}}
    JOIN workbook_rows USING (row_id, file_name, sheet_name)
    JOIN {{yearly_headers}} USING (file_name, sheet_name)
    JOIN {{annual_upload_validation}} USING (file_name, sheet_name)
    WHERE status = 'accepted' AND datv IS NOT NULL
), extended AS (
    SELECT reg_id, datv, marque, cd_typ_cons, cd_genre, march, usage_veh, 1::DOUBLE AS ventes,
           NULL::VARCHAR AS file_name, NULL::VARCHAR AS sheet_name
    FROM registrations
    UNION ALL
    SELECT (SELECT coalesce(max(reg_id), 0) FROM registrations) + row_number() OVER (ORDER BY row_id),
           datv, texts[4], texts[3], texts[6], texts[7], texts[8], IF(volume_at IS NULL, 1, coalesce(volume, 0)),
           file_name, sheet_name
    FROM lines
), markets AS (
    WITH registrations AS (SELECT * FROM extended)
    SELECT * FROM {{market_type_resolution}}
)
SELECT reg_id, datv, marque, cd_typ_cons, cd_genre, type_marche, ventes, file_name, sheet_name
FROM extended JOIN markets USING (reg_id)
