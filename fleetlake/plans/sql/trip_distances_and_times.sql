SELECT request_id, round(km, 2) AS distance_km,
       CASE WHEN isfinite(traffic_delay_multiplier) THEN round(km / 30 * traffic_delay_multiplier * 60, 1) END
           AS estimated_ride_time_min,
       round(leg, 2) AS pickup_distance_km, round(leg / 30 * 60, 1) AS pickup_eta_min
FROM ($measured_requests)
