SELECT month_start, count(*) FILTER (marche = 'VP') AS vp, count(*) FILTER (marche = 'VU') AS vu, total,
       if(total = 0, 0.5, vp / total) AS part_vp, 1 - part_vp AS part_vu,
       count(*) FILTER (marque_key IN ('VELMORA', 'ORVANTE', 'ZUKARIS')) AS focus_vol,
       if(total = 0, 0, focus_vol / total) AS focus_share,
       coalesce(max(ramadan_days), 0) AS ramadan_days, (count(ramadan_days) > 0)::INT AS est_ramadan
FROM {{sales_months}} LEFT JOIN {{sales}} USING (month_start) LEFT JOIN {{ramadan_months}} USING (month_start)
GROUP BY month_start, total
