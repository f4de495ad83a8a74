-- Each different line of each accepted sheet, and how many of its vehicles the register or an earlier sheet holds.
WITH accepted AS (
    SELECT row_id, file_name, sheet_name, datv, texts, list_position(header, 'VENTES') AS volume_at,
           [regexp_replace(replace(upper(trim(cell, E' \t\n\r')), ' ', '_'), '[^A-Z0-9_]', '', 'g')
            FOR cell IN header] AS names,
           [try_cast(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE)
            FOR text IN texts || [cells[volume_at]]] AS numbers
    FROM {{yearly_cells}}
    JOIN workbook_rows USING (row_id, file_name, sheet_name)
    JOIN {{yearly_headers}} USING (file_name, sheet_name)
    JOIN {{annual_upload_validation}} USING (file_name, sheet_name)
    WHERE status = 'accepted' AND datv IS NOT NULL
), markets AS (
    WITH registrations AS (
        SELECT row_id AS reg_id, texts[6] AS cd_genre, texts[7] AS march, texts[8] AS usage_veh FROM accepted
    )
    SELECT reg_id AS row_id, type_marche FROM {{market_type_resolution}}
), vehicles AS (
    SELECT row_id, file_name, sheet_name, type_marche, IF(volume_at IS NULL, 1, coalesce(numbers[20], 0)) AS volume,
           [datv, try_cast(regexp_extract(trim(texts[18], E' \t\n\r'), '^\d{4}-\d{2}-\d{2}') AS DATE)] AS days,
           [IF(list_position(names, 'IM_RI') IS NULL, 10, try_cast(round_even(numbers[2], 0) AS INT))::DOUBLE]
               || numbers[13:17] AS measures,
           texts[3:6] || [IF(list_position(names, 'MARCH') IS NULL, type_marche, texts[7])] || texts[8:12]
               || [texts[19]] AS labels
    FROM accepted JOIN markets USING (row_id)
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, 1, [datv, date_mec], [im_ri, puissance, ptac, pvid, cyl, place_assise],
           [nullif(text, '') FOR text IN [cd_typ_cons, marque, typ_com, cd_genre, march, usage_veh, energie, cd_ville,
                                          ville, societe, gps_coords]]
    FROM registrations
), lines AS (
    SELECT * EXCLUDE (row_id, volume), min(row_id) AS row_id, sum(volume) AS ventes FROM vehicles GROUP BY ALL
)
SELECT *, first(file_name) OVER earlier AS first_file_name, first(sheet_name) OVER earlier AS first_sheet_name,
       sign(ventes) * least(abs(ventes), coalesce(max(abs(ventes)) OVER earlier, 0)) AS held
FROM lines
WHERE abs(ventes) >= 1e-9
WINDOW earlier AS (PARTITION BY days, measures, labels, sign(ventes) ORDER BY row_id NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY row_id IS NOT NULL
