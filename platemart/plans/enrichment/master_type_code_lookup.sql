SELECT code AS cd_typ_cons, entry_id, marque, modele, segment, sous_segment, modele_pop,
       count(*) OVER (PARTITION BY code) AS n_entries
FROM (SELECT *, upper(trim(cd_typ_cons, E' \t\n\r')) AS code FROM type_codes)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY segment IS NULL, entry_id) = 1
