WITH repaired AS {{segment_hierarchy_repair}},
by_code AS (
    SELECT upper(trim(cd_typ_cons, E' \t\n\r')) AS code, r.segment, r.sous_segment
    FROM type_codes JOIN repaired r USING (entry_id)
    WHERE lookup_name = 'type_codes' AND r.segment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_id) = 1
), by_model AS (
    SELECT upper(trim(marque, E' \t\n\r')) AS brand, upper(trim(modele, E' \t\n\r')) AS model, r.segment, r.sous_segment
    FROM brand_models JOIN repaired r USING (entry_id)
    WHERE lookup_name = 'brand_models'
    QUALIFY row_number() OVER (PARTITION BY brand, model ORDER BY entry_id) = 1
)
SELECT reg_id,
       if(c.segment IS NOT NULL, c.segment, m.segment) AS segment,
       if(c.segment IS NOT NULL, c.sous_segment, m.sous_segment) AS sous_segment,
       CASE WHEN c.segment IS NOT NULL THEN 1 WHEN m.segment IS NOT NULL THEN 2 ELSE 0 END AS matched_pass
FROM {{labelled_registrations}}
LEFT JOIN by_code c ON code = cd_typ_cons_key
LEFT JOIN by_model m ON brand = marque_key AND model = typ_com_key
