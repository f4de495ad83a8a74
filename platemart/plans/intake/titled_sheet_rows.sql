WITH headers AS (
    SELECT file_name, sheet_name, row_id AS header_id,
           [translate(upper(trim(cell, E' \t\n\r')), ' _', '') FOR cell IN cells] AS names
    FROM workbook_rows
    WHERE file_name ILIKE '%segmentation%' AND upper(trim(cells[1], E' \t\n\r')) = 'CD_TYP_CONS'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY file_name, sheet_name)
)
SELECT row_id, file_name, sheet_name,
       cells[list_position(names, 'CDTYPCONS')] AS cd_typ_cons,
       cells[list_position(names, 'MARQUE')] AS marque,
       cells[list_position(names, 'MODELE')] AS modele,
       cells[list_position(names, 'SEGMENT')] AS segment,
       cells[least(list_position(names, 'SOUSSEGMENT'), list_position(names, 'SEGMENT+'))] AS sous_segment,
       cells[list_position(names, 'MODELEPOP')] AS modele_pop
FROM workbook_rows JOIN headers USING (file_name, sheet_name)
WHERE row_id > header_id AND cells[1] <> ''
