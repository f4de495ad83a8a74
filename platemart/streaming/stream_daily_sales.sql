SELECT datv AS jour, marche, count(*) AS ventes FROM {{delivered_sales}} GROUP BY ALL
