WITH profiles AS (
    SELECT * FROM ($reports) QUALIFY row_number() OVER (PARTITION BY driver_name, event_time ORDER BY $newest_first) = 1
)
SELECT r.driver_name, count(*) AS total_rides, count(*) FILTER (p.driver_id IS NULL) AS no_profile,
       count(*) FILTER (((hour::BIGINT - shift_start) % 24 + 24) % 24 >= shift_duration) AS off_shift,
       count(*) FILTER (r.vehicle_type <> p.vehicle_type) AS other_class
FROM (SELECT DISTINCT * FROM ($timed_rides) WHERE driver_name IS NOT NULL) r
ASOF LEFT JOIN profiles p ON r.driver_name = p.driver_name AND r.event_time > p.event_time
GROUP BY r.driver_name
