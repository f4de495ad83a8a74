SELECT marque_key AS marque, month_start, count(*) AS ventes,
       (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT AS total, ventes / total AS share
FROM {{new_vehicles}}
GROUP BY 1, 2
QUALIFY marque_key IN ('VELMORA', 'ORVANTE', 'ZUKARIS')
