WITH registrations AS {{current_deliveries}}
SELECT month_start, segment, count(*) AS vol, count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM {{segmented_sales}}
GROUP BY 1, 2
