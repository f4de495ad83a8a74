SELECT date_trunc('month', datv)::DATE AS month_start,
       count(*) FILTER (im_ri = 10) AS n_new, count(*) FILTER (im_ri = 20) AS n_used,
       count(*) - n_new - n_used AS n_other
FROM registrations
GROUP BY 1
