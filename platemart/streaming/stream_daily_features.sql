WITH merged AS MATERIALIZED {{annual_upload_merge}}
SELECT * FROM (WITH registrations AS (SELECT * FROM merged) SELECT * FROM {{prepare_daily_features}})
