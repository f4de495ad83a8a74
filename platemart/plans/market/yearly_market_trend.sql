WITH years AS (
    SELECT year(datv)::INT AS annee, count(*) FILTER (marche = 'VP') AS vp, count(*) FILTER (marche = 'VU') AS vu,
           count(*) - count(marche) AS autre, count(*) AS total, 100 * vp / nullif(vp + vu, 0) AS vp_pct
    FROM {{new_vehicles}}
    GROUP BY 1
)
SELECT this.*, this.vp_pct - previous.vp_pct AS vp_delta_points,
       100 * this.total / (SELECT arg_min(total, annee) FROM years) - 100 AS growth_pct
FROM years this LEFT JOIN years previous ON previous.annee = this.annee - 1
