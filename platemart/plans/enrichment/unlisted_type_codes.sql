WITH unlisted AS (
    SELECT cd_typ_cons_label AS cd_typ_cons, datv, upper(trim(segment, E' \t\n\r')) AS suggested_segment
    FROM {{labelled_registrations}} JOIN {{segment_two_pass_lookup}} USING (reg_id)
    WHERE matched_pass <> 1 AND cd_typ_cons_label IS NOT NULL
), suggestions AS (
    SELECT cd_typ_cons, suggested_segment
    FROM unlisted
    WHERE suggested_segment NOT IN ('', 'NAN', 'NONE', 'NULL', '0', '0.0', 'UNKNOWN', 'VIDE', '(VIDE)')
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY cd_typ_cons ORDER BY count(*) DESC, suggested_segment) = 1
)
SELECT cd_typ_cons, count(*) AS n_rows, max(datv) AS last_day, suggestions.suggested_segment
FROM unlisted LEFT JOIN suggestions USING (cd_typ_cons)
GROUP BY ALL
