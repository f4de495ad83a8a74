SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
       count(*) AS n_rows,
       count(DISTINCT delivery_id) AS n_deliveries,
       count(DISTINCT delivery_id) FILTER (datv IS NULL) AS n_undated,
       count(DISTINCT delivery_id) FILTER (datv < date_trunc('month', make_timestamp(epoch_us(received_at)))) AS n_late,
       count(DISTINCT delivery_id) FILTER (im_ri IS NULL OR im_ri NOT IN (10, 20)) AS n_bad_im_ri,
       count(DISTINCT delivery_id) FILTER (march IS NULL OR NOT regexp_matches(upper(march), 'VP|VU')) AS n_no_market,
       max(make_timestamp(epoch_us(received_at))::DATE - datv)::INT AS max_delay_days
FROM registration_feed
GROUP BY 1
