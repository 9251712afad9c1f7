SELECT request_id, event_time, hour, vehicle_type, driver_name, fare_euros
FROM ($timed_rides)
WHERE hour BETWEEN 7 AND 20 AND vehicle_type IN ('Standard', 'Electric')
