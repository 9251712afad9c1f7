WITH trips AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, coalesce(leg, 0) AS way
    FROM ($measured_requests) JOIN vehicle_tariffs USING (vehicle_type)
    WHERE event_time IS NOT NULL AND km IS NOT NULL AND isfinite(traffic_delay_multiplier)
),
drivers AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, count(DISTINCT driver_id) AS available
    FROM ($reports) WHERE status = 'available' GROUP BY 1
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY window_start) AS demand, coalesce(available, 0) AS supply
    FROM trips LEFT JOIN drivers USING (window_start)
)
SELECT request_id, $surge AS surge_multiplier, round(way, 2) AS pickup_distance_km, round(2 * way, 1) AS pickup_eta_min,
       round(km, 2) AS distance_km, round(2 * km * traffic_delay_multiplier, 1) AS estimated_ride_time_min,
       round(greatest(4, if(hour BETWEEN 7 AND 21, 3, 2.5) + base_surcharge
                         + 1.2 * km * surge_multiplier * class_multiplier
                         + way + 0.3 * estimated_ride_time_min * time_factor) + 1e-12, 2) AS fare_euros
FROM counted
