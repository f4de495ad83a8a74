SELECT month_start,
       count(*) FILTER (energie_label = 'ESSENCE') AS essence,
       count(*) FILTER (energie_label = 'GASOIL') AS gasoil,
       count(*) FILTER (energie_label = 'HYBRIDE') AS hybride,
       count(*) FILTER (energie_label = 'ÉLECTRIQUE') AS electrique,
       count(energie_label) - essence - gasoil - hybride - electrique AS autre,
       count(*) - count(energie_label) AS inconnu,
       count(*) AS total
FROM {{sales}}
GROUP BY 1
