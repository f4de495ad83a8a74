WITH names AS (
    SELECT file_name, sheet_name, generate_subscripts(header, 1)::INT AS col_no, unnest(header) AS raw_name
    FROM {{yearly_headers}}
), texts AS (
    SELECT row_id, file_name, sheet_name, generate_subscripts(cells, 1)::INT AS col_no,
           trim(unnest(cells), E' \t\n\r') AS cell
    FROM workbook_rows JOIN {{yearly_headers}} USING (file_name, sheet_name)
    WHERE row_id > header_id
), fits AS MATERIALIZED (
    SELECT *, ['string',
               IF(lower(cell) IN ('true', 'false'), 'boolean', ''),
               IF(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL, 'bigint', ''),
               IF(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(cell AS DOUBLE)), 'double', ''),
               IF(year(try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d') AS DATE)) > 0, 'date', '')] AS kinds
    FROM texts
    WHERE cell NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
), judged AS (
    SELECT file_name, sheet_name, col_no, raw_name, count(cell) AS n_values,
           count(*) FILTER ('boolean' IN kinds) AS n_truths,
           count(*) FILTER ('bigint' IN kinds) AS n_whole,
           count(*) FILTER ('double' IN kinds) AS n_numbers,
           regexp_replace(replace(upper(trim(raw_name, E' \t\n\r')), ' ', '_'), '[^A-Z0-9_]', '', 'g') AS clean_name,
           CASE WHEN regexp_matches(clean_name, 'DATV|DAT_V|DATE_V|^DMC$') THEN 'date'
                WHEN 2 * n_truths > n_values THEN 'boolean'
                WHEN 2 * n_numbers > n_values THEN IF(n_whole = n_numbers, 'bigint', 'double')
                ELSE 'string' END AS main_type
    FROM names FULL JOIN fits USING (file_name, sheet_name, col_no)
    GROUP BY 1, 2, 3, 4
), misfits AS (
    SELECT file_name, sheet_name, col_no, count(*) AS n, min(row_id) AS first_misfit_id
    FROM judged JOIN fits USING (file_name, sheet_name, col_no)
    WHERE NOT list_contains(kinds, main_type)
    GROUP BY ALL
)
SELECT file_name, sheet_name, col_no, raw_name, n_values,
       IF(n IS NULL OR main_type = 'date', main_type, 'string') AS inferred_type,
       main_type, coalesce(n, 0) AS n_misfits, first_misfit_id
FROM judged LEFT JOIN misfits USING (file_name, sheet_name, col_no)
