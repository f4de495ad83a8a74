SELECT month_start, marche, known_on, count(*) FILTER (sign > 0) AS added, count(*) FILTER (sign < 0) AS withdrawn,
       (sum(sum(sign)) OVER (PARTITION BY month_start, marche ORDER BY known_on))::BIGINT AS ventes
FROM {{sale_postings}}
GROUP BY month_start, marche, known_on
