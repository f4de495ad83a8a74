SELECT cd_typ_cons, month_start, share,
       lag(share, 1) OVER code AS share_lag1, lag(share, 3) OVER code AS share_lag3,
       lag(share, 6) OVER code AS share_lag6, lag(share, 12) OVER code AS share_lag12,
       avg(share) OVER (code ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS share_ma3,
       avg(share) OVER (code ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS share_ma6,
       avg(share) OVER (code ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS share_ma12,
       lag(total, 1) OVER code AS total_lag1, lag(total, 3) OVER code AS total_lag3,
       lag(total, 6) OVER code AS total_lag6, lag(total, 12) OVER code AS total_lag12,
       avg(total) OVER (code ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS total_ma3,
       avg(total) OVER (code ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS total_ma6,
       coalesce(ramadan_days, 0) AS ramadan_days,
       round(sin(pi() * month(month_start) / 6), 14) AS month_sin,
       round(cos(pi() * month(month_start) / 6), 14) AS month_cos
FROM {{code_months}} LEFT JOIN {{ramadan_months}} USING (month_start)
WINDOW code AS (PARTITION BY cd_typ_cons ORDER BY month_start)
QUALIFY month_no > 12
