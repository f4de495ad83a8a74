-- Registrations with their market and month, and a match key and a label for each hand-typed column.
WITH keyed AS (
    SELECT *, upper(trim(COLUMNS('^(marque|ville|energie|cd_typ_cons|typ_com)$'), E' \t\n\r')) AS '\1_key'
    FROM registrations
)
SELECT *,
       nullif(regexp_extract(upper(march), 'VP|VU'), '') AS marche,
       date_trunc('month', datv)::DATE AS month_start,
       CASE WHEN COLUMNS('(.*)_key') NOT IN ('', 'NAN', 'NONE', 'NULL', '0', '0.0', 'UNKNOWN', 'VIDE', '(VIDE)')
            THEN COLUMNS('(.*)_key') END AS '\1_label'
FROM keyed
