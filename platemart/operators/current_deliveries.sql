SELECT *
FROM registration_feed
WHERE datv IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reg_id ORDER BY received_at DESC, delivery_id DESC) = 1
