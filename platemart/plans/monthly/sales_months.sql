-- Every month from the first sale to the last, numbered from 1, with its total.
WITH sold AS {{sales}},
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM sold
)
SELECT month_start, row_number() OVER (ORDER BY month_start) AS month_no, count(datv) AS total
FROM months LEFT JOIN sold USING (month_start)
GROUP BY 1
