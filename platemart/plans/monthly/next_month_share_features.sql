WITH aged AS (SELECT *, max(month_no) OVER () - month_no AS age FROM {{code_months}}),
features AS (
    SELECT cd_typ_cons, (max(month_start) + INTERVAL 1 MONTH)::DATE AS month_start,
           arg_min(share, age) AS share_last, avg(share) FILTER (age < 3) AS share_mean3,
           avg(share) FILTER (age < 6) AS share_mean6, avg(share) FILTER (age < 12) AS share_mean12,
           arg_min(total, age) AS total_last, avg(total) FILTER (age < 3) AS total_mean3,
           avg(total) FILTER (age < 6) AS total_mean6, avg(total) FILTER (age < 12) AS total_mean12
    FROM aged
    GROUP BY 1
)
SELECT features.*, coalesce(ramadan_days, 0) AS ramadan_days
FROM features LEFT JOIN {{ramadan_months}} USING (month_start)
