WITH years AS (SELECT year(datv)::INT AS annee, count(*) AS n_rows, count(COLUMNS(*)) FROM registrations GROUP BY 1)
SELECT annee, column_name, n_rows, n_filled, 100 * n_filled / n_rows AS coverage_pct, 2 * n_filled >= n_rows AS passes
FROM (UNPIVOT years ON COLUMNS(* EXCLUDE (annee, n_rows)) INTO NAME column_name VALUE n_filled)
