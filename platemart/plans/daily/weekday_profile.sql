SELECT marche, year(jour)::INT AS annee, (isodow(jour) - 1)::INT AS jour_semaine, count(*) AS n_days,
       avg(raw_ventes) AS mean_ventes, quantile_cont(raw_ventes, 0.25) AS q1,
       quantile_cont(raw_ventes, 0.5) AS median_ventes, quantile_cont(raw_ventes, 0.75) AS q3
FROM {{market_days}}
GROUP BY ALL
