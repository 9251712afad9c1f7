WITH bookings AS (
    SELECT DISTINCT request_id, driver_name, event_time AS ride_start,
           event_time + to_seconds(6 * (round(pickup_eta_min::DOUBLE * 10)
                                        + round(estimated_ride_time_min::DOUBLE * 10))) AS ride_end
    FROM ($timed_rides)
    WHERE driver_name IS NOT NULL AND pickup_eta_min BETWEEN 0 AND 1440 AND estimated_ride_time_min BETWEEN 0 AND 1440
)
SELECT b.*, count(*) AS open_rides
FROM bookings b JOIN bookings earlier
  ON earlier.driver_name = b.driver_name AND earlier.ride_end > b.ride_start AND earlier.ride_start <= b.ride_start
 AND (earlier.ride_start < b.ride_start OR earlier.request_id < b.request_id)
GROUP BY ALL
