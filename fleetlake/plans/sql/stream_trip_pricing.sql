WITH trips AS (
    SELECT *, coalesce(leg, 0) AS way, round(2 * km * traffic_delay_multiplier, 1) AS minutes,
           if(hour BETWEEN 7 AND 21, 3, 2.5) + base_surcharge + 1.2 * km * quoted_surge * class_multiplier
           + 0.3 * minutes * time_factor AS quote
    FROM ($measured_requests) JOIN vehicle_tariffs USING (vehicle_type)
    WHERE event_time IS NOT NULL AND km IS NOT NULL AND isfinite(traffic_delay_multiplier) AND isfinite(quoted_surge)
)
SELECT request_id, round(km, 2) AS distance_km, minutes AS estimated_ride_time_min,
       round(way, 2) AS pickup_distance_km, round(2 * way, 1) AS pickup_eta_min,
       round(greatest(4, quote) + 1e-12, 2) AS quoted_fare, round(greatest(4, quote + way) + 1e-12, 2) AS fare_euros
FROM trips
