SELECT file_name, sheet_name, row_id AS header_id, cells AS header, count(*) OVER sheet - 1 AS n_rows
FROM workbook_rows
WHERE file_name NOT ILIKE '%segmentation%'
WINDOW sheet AS (PARTITION BY file_name, sheet_name)
QUALIFY row_id = min(row_id) OVER sheet
