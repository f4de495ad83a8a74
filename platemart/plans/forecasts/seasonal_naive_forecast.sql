WITH sold AS (SELECT * FROM {{sales}} WHERE year(datv) <= 2025),
grid AS (
    SELECT societe, marche,
           unnest(generate_series((SELECT least(min(month_start), DATE '2025-01-01') FROM sold), DATE '2026-06-01',
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM sold
    WHERE societe IS NOT NULL
    GROUP BY 1, 2
), months AS (
    SELECT societe, marche, month_start, if(year(month_start) <= 2025, count(datv), NULL) AS actual,
           if(month_start >= (SELECT min(month_start) FROM sold), actual, NULL) AS history
    FROM grid LEFT JOIN sold USING (societe, marche, month_start)
    GROUP BY 1, 2, 3
)
SELECT societe, marche, month_start, if(year(month_start) = 2025, 'backtest', 'future') AS phase, actual,
       if(year(month_start) = 2025,
          coalesce(lag(history, 12) OVER (series ORDER BY month_start),
                   avg(history) FILTER (year(month_start) < 2025) OVER series),
          coalesce(avg(history) OVER (PARTITION BY societe, marche, month(month_start)), avg(history) OVER series)
       ) AS predicted
FROM months
WINDOW series AS (PARTITION BY societe, marche)
QUALIFY year(month_start) >= 2025
