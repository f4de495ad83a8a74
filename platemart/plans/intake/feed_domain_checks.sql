WITH feed AS (SELECT *, nullif(regexp_extract(upper(march), 'VP|VU'), '') AS marche FROM registration_feed)
SELECT count(*) AS n_rows,
       count(*) - count(DISTINCT delivery_id) AS repeated_rows,
       count(*) - count(DISTINCT reg_id) AS repeated_ids,
       count(DISTINCT reg_id) FILTER (reg_id IN (SELECT reg_id FROM registrations)) AS known_ids,
       count(*) - count(datv) AS n_undated,
       count(*) FILTER (im_ri = 10) AS n_new,
       count(*) FILTER (im_ri = 20) AS n_used,
       count(*) FILTER (im_ri IS NULL OR im_ri NOT IN (10, 20)) AS n_bad_im_ri,
       count(*) FILTER (marche = 'VP') AS n_vp,
       count(*) FILTER (marche = 'VU') AS n_vu,
       count(*) - count(marche) AS n_no_market,
       count(im_ri) > 0 AND count(marche) > 0 AS usable
FROM feed
