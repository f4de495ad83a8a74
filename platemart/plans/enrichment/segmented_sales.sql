-- Sales with the segment and sub-segment labels of their type code.
WITH codes AS (
    SELECT upper(trim(cd_typ_cons, E' \t\n\r')) AS cd_typ_cons_label, upper(trim(COLUMNS('segment'), E' \t\n\r'))
    FROM type_codes
    WHERE segment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cd_typ_cons_label ORDER BY entry_id) = 1
)
SELECT * EXCLUDE (segment, sous_segment),
       CASE WHEN COLUMNS('segment') NOT IN ('', 'NAN', 'NONE', 'NULL', '0', '0.0', 'UNKNOWN', 'VIDE', '(VIDE)')
            THEN COLUMNS('segment') ELSE 'UNKNOWN' END
FROM {{sales}} LEFT JOIN codes USING (cd_typ_cons_label)
