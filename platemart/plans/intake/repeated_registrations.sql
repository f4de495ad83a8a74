WITH copies AS (
    SELECT * EXCLUDE (reg_id), min(reg_id) AS first_reg_id, max(reg_id) AS last_reg_id, count(*) AS n_entries
    FROM registrations
    GROUP BY ALL
)
SELECT first_reg_id, last_reg_id, n_entries, datv, societe FROM copies WHERE n_entries > 1
