WITH series AS (SELECT marche AS name, jour, raw_ventes FROM {{market_days}})
SELECT jour, name AS marche, ventes, ventes_ma7, ventes_ma30, ventes_ma90,
       ventes_lag1, ventes_lag7, ventes_lag30, ventes_lag90, ventes_jour_suivant,
       (EXISTS (FROM calendar_periods WHERE kind = 'ramadan' AND jour BETWEEN date_debut AND date_fin))::INT
           AS est_ramadan,
       CASE WHEN year(jour) BETWEEN 2019 AND 2023 THEN 'train' WHEN year(jour) = 2024 THEN 'validation'
            WHEN year(jour) = 2025 THEN 'test' END AS split_name
FROM {{featured_series}}
WHERE jour < (SELECT max(jour) FROM series)
