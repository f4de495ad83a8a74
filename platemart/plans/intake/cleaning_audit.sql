SELECT file_name, sheet_name, n_rows,
       count(*) FILTER (is_repeat) AS n_repeated,
       count(*) FILTER (NOT is_repeat AND datv IS NULL) AS n_undated,
       count(datv) FILTER (NOT is_repeat) AS n_kept,
       min(datv) FILTER (NOT is_repeat) AS first_day,
       max(datv) FILTER (NOT is_repeat) AS last_day
FROM {{yearly_headers}} LEFT JOIN {{yearly_cells}} USING (file_name, sheet_name)
GROUP BY ALL
