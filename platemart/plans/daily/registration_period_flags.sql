SELECT reg_id, datv,
       (EXISTS (FROM calendar_periods WHERE kind = 'ramadan' AND datv BETWEEN date_debut AND date_fin))::INT
           AS est_ramadan,
       (EXISTS (FROM calendar_periods WHERE kind = 'holiday' AND datv BETWEEN date_debut AND date_fin))::INT
           AS est_fete_publique,
       (isodow(datv) >= 6)::INT AS est_weekend
FROM registrations
