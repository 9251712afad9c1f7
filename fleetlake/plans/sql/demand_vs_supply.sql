SELECT hour, requested_rides, coalesce(shift_start, 0) AS shift_start, coalesce(active_drivers, 0) AS active_drivers
FROM (SELECT hour, count(*) AS requested_rides FROM ($timed_rides) GROUP BY hour)
LEFT JOIN (SELECT shift_start, count(*) AS active_drivers FROM driver_updates GROUP BY 1) ON shift_start = hour
ORDER BY hour
