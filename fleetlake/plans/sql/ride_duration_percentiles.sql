SELECT vehicle_type, hour, count(*) AS total_rides, quantile_cont(duration, 0.5e0) AS p50_min,
       quantile_cont(duration, 0.9e0) AS p90_min, quantile_cont(duration, 0.99e0) AS p99_min, max(duration) AS max_min
FROM (SELECT *, estimated_ride_time_min::DOUBLE AS duration FROM ($timed_rides))
WHERE isfinite(duration)
GROUP BY vehicle_type, hour
