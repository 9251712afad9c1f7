SELECT vehicle_type, count(*) AS drivers, count(*) FILTER (status = 'available') AS available_drivers,
       count(*) FILTER (status = 'available' AND event_time >= newest - INTERVAL 30 MINUTE) AS fresh_available
FROM (
    SELECT *, max(event_time) OVER () AS newest FROM ($driver_records)
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY $newest_first) = 1
)
GROUP BY vehicle_type
