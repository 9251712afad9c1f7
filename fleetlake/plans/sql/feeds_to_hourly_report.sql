WITH timed AS (SELECT *, hour($event_time)::INT AS hour FROM ($ride_records)),
supply AS (SELECT shift_start AS hour, count(*) AS reports FROM ($driver_records) GROUP BY shift_start)
SELECT hour, $ride_figures, coalesce(max(reports), 0) AS active_drivers
FROM timed LEFT JOIN supply USING (hour)
WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
