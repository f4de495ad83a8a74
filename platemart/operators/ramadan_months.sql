SELECT date_trunc('month', jour)::DATE AS month_start, count(*)::INT AS ramadan_days
FROM {{period_days}}
WHERE kind = 'ramadan'
GROUP BY ALL
