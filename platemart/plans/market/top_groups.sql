SELECT (row_number() OVER (ORDER BY count(*) DESC, groupe))::INT AS rank_no, groupe,
       trim(regexp_replace(groupe, '(?s)\s*\(.*\)', ''), E' \t\n\r') AS short_name,
       count(*) AS ventes, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM registrations JOIN {{brand_group_resolution}} USING (reg_id)
WHERE im_ri = 10
GROUP BY groupe
QUALIFY rank_no <= 10
