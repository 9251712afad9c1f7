SELECT date_trunc('hour', event_time) AS window_start, count(request_id) AS requested_rides,
       count(DISTINCT driver_id) FILTER (status = 'available') AS available_drivers,
       requested_rides - available_drivers AS gap, requested_rides / nullif(available_drivers, 0) AS ratio
FROM (
    SELECT event_time, request_id FROM ($timed_rides)
    UNION ALL BY NAME
    SELECT event_time, driver_id, status FROM ($reports)
)
GROUP BY 1
