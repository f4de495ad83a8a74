WITH parsed AS (
    SELECT reg_id, datv, date_mec, im_ri, puissance,
           try_cast(regexp_extract(COLUMNS('cd_genre|cd_ville'), '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE)
    FROM registrations
)
SELECT reg_id,
       coalesce(nullif(cd_genre, 0),
                (SELECT cd_genre FROM parsed WHERE cd_genre <> 0 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
                cd_genre) AS genre,
       coalesce(nullif(cd_ville, 0),
                (SELECT cd_ville FROM parsed WHERE cd_ville <> 0 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
                cd_ville) AS cd_ville,
       coalesce(nullif(puissance, 0), (SELECT median(puissance) FROM parsed WHERE puissance <> 0), puissance)
           AS puissance,
       if(im_ri IN (10, 20), im_ri,
          (SELECT if(count(*) FILTER (im_ri = 20) > count(*) FILTER (im_ri = 10), 20, 10) FROM parsed)) AS im_ri,
       coalesce(date_mec, datv) AS date_mec
FROM parsed
