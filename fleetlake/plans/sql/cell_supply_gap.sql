WITH events AS (
    SELECT event_time, pickup_latitude AS latitude, pickup_longitude AS longitude, request_id FROM ($timed_rides)
    UNION ALL BY NAME
    SELECT event_time, latitude, longitude, driver_id FROM ($reports) WHERE status = 'available'
)
SELECT date_trunc('hour', event_time) AS hour_start, floor(round(latitude * 1e6) / 10000)::INT AS cell_y,
       floor(round(longitude * 1e6) / 10000)::INT AS cell_x,
       count(DISTINCT request_id) AS requested_rides, count(DISTINCT driver_id) AS available_drivers,
       requested_rides - available_drivers AS gap, requested_rides / nullif(available_drivers, 0) AS ratio
FROM events WHERE $position_in_area GROUP BY 1, 2, 3
