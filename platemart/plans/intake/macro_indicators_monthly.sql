WITH cells AS (
    SELECT sheet_name, nullif(trim(COLUMNS(* EXCLUDE (entry_id, sheet_name)), E' \t\n\r'), '') FROM macro_rows
), dated AS (
    SELECT sheet_name,
           CASE WHEN annee IS NOT NULL AND mois IS NOT NULL
                THEN regexp_extract(annee, '^\d{4}$') || '-' || regexp_extract(mois, '^0*([1-9]|1[0-2])$', 1) || '-01'
                WHEN date_txt IS NOT NULL THEN regexp_extract(date_txt, '^\d{4}-\d{2}-\d{2}')
                ELSE regexp_extract(annee, '^\d{4}$') || '-01-01' END AS day,
           try_cast(replace(regexp_extract(COLUMNS('pib_index|inflation|taux_'), '^[+-]?(\d+[.,]?\d*|[.,]\d+)$'),
                            ',', '.') AS DOUBLE)
    FROM cells
)
SELECT sheet_name, date_trunc('month', day::DATE)::DATE AS month_start,
       avg(COLUMNS('pib_index|inflation|taux_')),
       regexp_matches(lower(sheet_name), 'scenario|baseline|optimiste|pessimiste|prudent|conserv') AS is_scenario
FROM dated
WHERE try_cast(day AS DATE) IS NOT NULL
GROUP BY 1, 2
