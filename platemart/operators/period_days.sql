SELECT DISTINCT kind, unnest(generate_series(date_debut, date_fin, INTERVAL 1 DAY))::DATE AS jour
FROM calendar_periods
WHERE date_debut <= date_fin
