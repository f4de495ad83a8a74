WITH cells AS (
    SELECT file_name, sheet_name, generate_subscripts(header, 1)::INT AS col_no, unnest(header) AS raw_name
    FROM {{yearly_headers}}
), based AS (
    SELECT *, coalesce(regexp_replace(replace(upper(trim(raw_name, E' \t\n\r')), ' ', '_'), '[^A-Z0-9_]', '', 'g'),
                       'UNNAMED_' || (col_no - 1)) AS base
    FROM cells
), cleaned AS (
    SELECT *, concat(base, '_' || nullif(row_number() OVER copies - 1, 0)) AS clean_name
    FROM based
    WINDOW copies AS (PARTITION BY file_name, sheet_name, base ORDER BY col_no)
), judged AS (
    SELECT *, regexp_full_match(clean_name, 'UNNAMED_.*|VENTES_(2019|202[0-5])')
              OR clean_name IN ('TOUS', 'TOTAL', 'MOIS', 'MOIS_11', 'DAT1', 'MARQUE1', 'MARQUE_1', 'DMC1',
                                'DAT_IMMATR', 'CHA', 'SSIS', 'CHASSIS', 'MODLES', 'MODLE_POPULAIRE') AS dropped
    FROM cleaned
)
SELECT file_name, sheet_name, col_no, raw_name, clean_name,
       CASE WHEN dropped THEN NULL
            WHEN clean_name = 'POSITIONS' THEN 'GPS_COORDS'
            WHEN clean_name = 'DMC' THEN 'DATE_MEC'
            WHEN clean_name = 'SOCIT' THEN 'SOCIETE'
            WHEN col_no = min(col_no) FILTER (NOT dropped AND regexp_matches(clean_name, 'DATV|DAT_V|DATE_V'))
                          OVER (PARTITION BY file_name, sheet_name) THEN 'DATV'
            ELSE clean_name END AS final_name
FROM judged
