hour BETWEEN hour_min AND hour_max AND (vehicle_types IS NULL OR list_contains(vehicle_types, vehicle_type))
