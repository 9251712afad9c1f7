SELECT request_id, r.event_time AS ride_time, driver_id, u.event_time AS report_time, status,
       latitude AS driver_latitude, longitude AS driver_longitude
FROM ($timed_rides) r JOIN ($reports) u
  ON u.driver_name = r.driver_name AND u.event_time < r.event_time AND u.event_time >= r.event_time - INTERVAL 20 MINUTE
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY u.event_time DESC, msg_offset DESC, msg_partition DESC) = 1
