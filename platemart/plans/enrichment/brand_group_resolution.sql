WITH owners AS (
    SELECT upper(trim(marque, E' \t\n\r')) AS marque_key, groupe, distributeur,
           upper(trim(groupe, E' \t\n\r')) IN ('DIVERS', 'DIVER', 'DIVERS.') AS generic
    FROM brand_groups
    QUALIFY row_number() OVER (PARTITION BY marque_key ORDER BY entry_id) = 1
), origins AS (
    SELECT upper(trim(marque, E' \t\n\r')) AS marque_key, pays_dorigine, continent
    FROM brand_origins
    QUALIFY row_number() OVER (PARTITION BY marque_key ORDER BY entry_id) = 1
), looked_up AS (
    SELECT * FROM {{labelled_registrations}} LEFT JOIN owners USING (marque_key) LEFT JOIN origins USING (marque_key)
), main_groups AS (
    SELECT distributeur, groupe AS main_group
    FROM looked_up
    WHERE NOT generic
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY distributeur ORDER BY count(*) DESC, groupe) = 1
)
SELECT reg_id,
       coalesce(
           if(generic, main_group, groupe),
           'GROUPE_' || nullif(regexp_replace(regexp_replace(marque_key, '\s+', '_', 'g'), '[^A-Z0-9_]', '', 'g'), ''),
           'GROUPE_AUTRE'
       ) AS groupe,
       distributeur, pays_dorigine, continent
FROM looked_up LEFT JOIN main_groups USING (distributeur)
