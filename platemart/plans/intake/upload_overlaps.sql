WITH lines AS (
    SELECT *, sum(abs(ventes)) OVER (PARTITION BY file_name, sheet_name) AS stated FROM {{matched_upload_lines}}
), pairs AS (
    SELECT file_name, sheet_name, first_file_name, first_sheet_name, count(*) AS n_lines, sum(abs(held)) AS held,
           sum(abs(held)) / max(stated) AS share
    FROM lines
    WHERE held <> 0
    GROUP BY ALL
)
SELECT *, round(share, 9) >= 0.5 AS is_resent FROM pairs
