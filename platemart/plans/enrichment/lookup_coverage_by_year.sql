SELECT year(datv)::INT AS annee, count(*) AS n_rows,
       count(*) FILTER (matched_pass = 1) AS n_pass1,
       count(*) FILTER (matched_pass = 2) AS n_pass2,
       count(sous_segment) AS n_sous_segment,
       100 * (n_pass1 + n_pass2) / n_rows AS segment_pct,
       count(*) FILTER (marque_key IN (SELECT upper(trim(marque, E' \t\n\r')) FROM brand_groups)) AS n_group,
       count(*) FILTER (marque_key IN (SELECT upper(trim(marque, E' \t\n\r')) FROM brand_origins)) AS n_origin
FROM {{labelled_registrations}} JOIN {{segment_two_pass_lookup}} USING (reg_id)
GROUP BY 1
