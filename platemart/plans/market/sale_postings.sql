-- Each sale on the day its version was received, and with the opposite sign on the day the next version was.
WITH versions AS (
    SELECT *, DATE '1970-01-01' + floor(epoch_us(received_at) / 86400e6)::INT AS since
    FROM registration_feed
    WHERE datv IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reg_id, since ORDER BY received_at DESC, delivery_id DESC) = 1
), sold AS (
    WITH registrations AS (SELECT *, lead(since) OVER (PARTITION BY reg_id ORDER BY since) AS replaced FROM versions)
    SELECT * FROM {{sales}}
)
SELECT marche, month_start, datv AS jour, since AS known_on, 1 AS sign FROM sold
UNION ALL
SELECT marche, month_start, datv, replaced, -1 FROM sold WHERE replaced IS NOT NULL
