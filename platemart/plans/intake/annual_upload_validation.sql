WITH sheets AS (
    SELECT *, [name FOR name IN ['DATV', 'MARQUE', 'CD_TYP_CONS', 'CD_GENRE']
               IF list_position(header, name) IS NULL] AS missing
    FROM {{yearly_headers}}
)
SELECT file_name, sheet_name, n_rows, coalesce(len(header), 0)::INT AS n_columns,
       coalesce(array_to_string(missing, ', '), '') AS missing_columns,
       CASE WHEN n_rows = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'rejected' ELSE 'accepted' END AS status
FROM sheets
