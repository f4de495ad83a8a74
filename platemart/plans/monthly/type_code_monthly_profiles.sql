WITH active AS (SELECT * FROM {{code_months}} QUALIFY sum(vol) OVER (PARTITION BY month_start) > 0)
SELECT cd_typ_cons, list(vol ORDER BY month_start) AS profile, sum(vol)::BIGINT AS total,
       min(month_start) FILTER (vol > 0) AS first_month, max(month_start) FILTER (vol > 0) AS last_month
FROM active
GROUP BY 1
