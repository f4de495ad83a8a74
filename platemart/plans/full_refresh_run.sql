WITH registrations AS MATERIALIZED (
    SELECT * REPLACE (
        try_cast(round_even(
            try_cast(regexp_extract(im_ri, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE), 0) AS INT) AS im_ri,
        try_cast(regexp_extract(date_mec, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS date_mec)
    FROM {{clean_yearly_files}}
)
SELECT date_trunc('month', datv)::DATE AS month_start, type_marche, segment, groupe, count(*) AS ventes
FROM {{enrich_registrations}}
WHERE im_ri = 10 AND type_marche IN ('VP', 'VU')
GROUP BY ALL
