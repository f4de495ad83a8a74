SELECT marque_label, continent_label
FROM (SELECT entry_id, upper(trim(COLUMNS('(marque|continent)'), E' \t\n\r')) AS '\1_label' FROM brand_origins)
QUALIFY row_number() OVER (PARTITION BY marque_label ORDER BY entry_id) = 1
    AND continent_label NOT IN ('', 'NAN', 'NONE', 'NULL', '0', '0.0', 'UNKNOWN', 'VIDE', '(VIDE)')
