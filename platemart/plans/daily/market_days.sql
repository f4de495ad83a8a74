SELECT days.marche, jour, count(datv) AS raw_ventes
FROM (SELECT jour, unnest(['VP', 'VU']) AS marche FROM {{sales_days}}) days
LEFT JOIN {{sales}} sold ON datv = jour AND sold.marche = days.marche
GROUP BY 1, 2
