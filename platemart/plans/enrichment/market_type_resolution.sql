WITH genres AS (
    SELECT regexp_replace(upper(trim(cd_genre_num, E' \t\n\r')), '\.0+$', '') AS code, march_type
    FROM genre_markets
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_id) = 1
), evidence AS (
    SELECT reg_id, march, march_type,
           CASE WHEN regexp_matches(upper(usage_veh), 'UTILIT|CAMION|REMORQ|FOURG') THEN 'VU'
                WHEN upper(usage_veh) LIKE '%PARTICUL%' THEN 'VP' END AS by_use,
           upper(coalesce(march, march_type, by_use, 'AUTRE')) AS text
    FROM registrations
    LEFT JOIN genres ON code = regexp_replace(upper(trim(cd_genre, E' \t\n\r')), '\.0+$', '')
)
SELECT reg_id,
       coalesce(nullif(regexp_extract(text, 'VP|VU'), ''), nullif(regexp_extract(text, 'AUTRE'), '')) AS type_marche,
       CASE WHEN march IS NOT NULL THEN 'march' WHEN march_type IS NOT NULL THEN 'genre'
            WHEN by_use IS NOT NULL THEN 'usage' ELSE 'default' END AS label_source
FROM evidence
