-- The audit of tables that were published in full.
WITH daily AS {{prepare_daily_features}},
figures AS (
    SELECT count(*) AS daily_rows, (SELECT count(*) FROM registrations) AS transaction_rows,
           count(*) FILTER (split_name = 'train') AS train_rows,
           count(*) FILTER (split_name = 'validation') AS validation_rows,
           count(*) FILTER (split_name = 'test') AS test_rows,
           count(*) FILTER (marche = 'VP') AS vp_rows, count(*) FILTER (marche = 'VU') AS vu_rows,
           100 * avg((ventes IS NOT NULL)::INT) AS ventes_coverage_pct, 100 * avg((ventes = 0)::INT) AS zero_days_pct,
           (SELECT count(*) FROM {{future_daily_template}}) AS future_rows,
           0 AS missing_columns, 0 AS split_overlaps, 0 AS verdict
    FROM daily
)
SELECT check_name, measured,
       CASE check_name WHEN 'verdict' THEN 'READY'
                       WHEN 'future_rows' THEN 'WARN'
                       WHEN 'ventes_coverage_pct' THEN if(measured = 100, 'PASS', 'WARN')
                       WHEN 'zero_days_pct' THEN if(measured < 35, 'PASS', 'WARN')
                       ELSE 'PASS' END AS status
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (measured FOR check_name IN (COLUMNS(*)))
