SELECT request_id,
       CASE WHEN isfinite(quoted_surge) AND isfinite(traffic_delay_multiplier) AND fare IS NOT NULL
            THEN round(greatest(fare, 4) + 1e-12, 2) END AS fare_euros
FROM (
    SELECT *, CASE WHEN hour BETWEEN 7 AND 21 THEN 3 WHEN hour IS NOT NULL THEN 2.5 END + base_surcharge
              + km * 1.2 * quoted_surge * class_multiplier
              + round(km / 30 * traffic_delay_multiplier * 60, 1) * 0.3 * time_factor AS fare
    FROM ($measured_requests) LEFT JOIN vehicle_tariffs USING (vehicle_type)
)
