-- Each data row of the yearly files with its nineteen field texts, its date, and whether it repeats an earlier row.
WITH named AS (
    SELECT *, [regexp_replace(replace(upper(trim(cell, E' \t\n\r')), ' ', '_'), '[^A-Z0-9_]', '', 'g')
               FOR cell IN header] AS names
    FROM {{yearly_headers}}
), layouts AS (
    SELECT file_name, sheet_name, header_id,
           [list_position([regexp_matches(name, 'DATV|DAT_V|DATE_V') FOR name IN names], true)]
           || [list_position(names, wanted) FOR wanted IN [
                   'IM_RI', 'CD_TYP_CONS', 'MARQUE', 'TYP_COM', 'CD_GENRE', 'MARCH', 'USAGE', 'ENERGIE', 'CD_VILLE',
                   'VILLE', 'SOCIT', 'PUISSANCE', 'PTAC', 'PVID', 'CYL', 'PLACE_ASSISE', 'DMC', 'POSITIONS']] AS places
    FROM named
), taken AS (
    SELECT row_id, file_name, sheet_name, [nullif(cells[place], '') FOR place IN places] AS texts
    FROM workbook_rows JOIN layouts USING (file_name, sheet_name)
    WHERE row_id > header_id
)
SELECT *,
       try_cast(regexp_extract(trim(texts[1], E' \t\n\r'), '^\d{4}-\d{2}-\d{2}') AS DATE) AS datv,
       row_id > min(row_id) OVER (PARTITION BY texts) AS is_repeat
FROM taken
