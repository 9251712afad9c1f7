SELECT request_id, driver_id, u.event_time AS report_time, latitude AS driver_latitude, longitude AS driver_longitude
FROM ($requests) r LEFT JOIN ($reports) u ON u.driver_name = r.driver_name AND u.event_time < r.event_time
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY u.event_time DESC, msg_offset DESC, msg_partition DESC) = 1
