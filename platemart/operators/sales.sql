SELECT * FROM {{new_vehicles}} WHERE marche IS NOT NULL
