SELECT societe, month_start, count(*) AS sold FROM {{sales}} GROUP BY ALL
