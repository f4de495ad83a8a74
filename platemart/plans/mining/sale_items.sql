SELECT reg_id AS basket,
       unnest(['marche=' || marche, 'region=' || continent_label, 'energie=' || energie_label,
               'mois=' || month(datv), 'marque=' || marque_label]) AS item
FROM {{sales}} LEFT JOIN {{brand_continents}} USING (marque_label)
