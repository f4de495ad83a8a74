WITH vehicles AS {{new_vehicles}}
SELECT 'market' AS series_kind, 'Tous' AS series_name, month_start, count(*) AS ventes FROM vehicles GROUP BY ALL
UNION ALL
SELECT 'societe', societe, month_start, count(*) FROM vehicles WHERE societe IS NOT NULL GROUP BY ALL
