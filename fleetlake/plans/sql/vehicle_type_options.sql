SELECT vehicle_type, row_number() OVER (ORDER BY vehicle_type)::INT AS place FROM rides GROUP BY vehicle_type
