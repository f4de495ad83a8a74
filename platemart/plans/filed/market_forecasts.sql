SELECT societe, scenario, marche, month_start, avg(prevision) AS forecast FROM {{current_figures}} GROUP BY ALL
