SELECT date_trunc('month', datv)::DATE AS month_start, count(*) AS n_rows, min(datv) AS first_day, max(datv) AS last_day
FROM {{clean_yearly_files}}
GROUP BY 1
