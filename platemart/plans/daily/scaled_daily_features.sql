WITH measures AS (
    SELECT jour, marche, split_name, ventes, COLUMNS('_lag'), COLUMNS('_ma') FROM {{prepare_daily_features}}
)
SELECT jour, marche, split_name,
       (COLUMNS('(ventes.*)') - avg(if(split_name = 'train', COLUMNS('(ventes.*)'), NULL)) OVER ())
       / coalesce(nullif(stddev_pop(if(split_name = 'train', COLUMNS('(ventes.*)'), NULL)) OVER (), 0), 1) AS '\1_norm'
FROM measures
