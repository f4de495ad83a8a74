SELECT unnest(generate_series(min(datv), max(datv), INTERVAL 1 DAY))::DATE AS jour FROM {{sales}}
