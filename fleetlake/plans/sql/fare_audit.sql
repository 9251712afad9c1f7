SELECT *, if(fare_euros > expected_fare, 'over', 'under') AS verdict
FROM (
    SELECT DISTINCT request_id, fare_euros,
           greatest(4, if(hour BETWEEN 7 AND 21, 3, 2.5) + base_surcharge
                       + distance_km * 1.2e0 * surge_multiplier * class_multiplier + pickup_distance_km
                       + estimated_ride_time_min * 0.3e0 * time_factor) AS expected_fare
    FROM ($timed_rides) JOIN vehicle_tariffs USING (vehicle_type)
    WHERE isfinite(fare_euros) AND isfinite(distance_km) AND isfinite(surge_multiplier)
      AND isfinite(pickup_distance_km) AND isfinite(estimated_ride_time_min)
)
WHERE abs(fare_euros - expected_fare) > 0.1e0
