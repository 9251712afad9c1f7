WITH flagged AS (
    SELECT *, (driver_name, vehicle_type, shift_start, shift_duration) AS profile,
           profile IS DISTINCT FROM lag(profile) OVER in_order AS changed
    FROM (SELECT DISTINCT * FROM ($reports))
    WINDOW in_order AS (PARTITION BY driver_id ORDER BY event_time, msg_offset, msg_partition)
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY driver_id ORDER BY event_time, msg_offset, msg_partition)
                  AS version
    FROM flagged
)
SELECT driver_id, version, driver_name, vehicle_type, shift_start, shift_duration, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY driver_id ORDER BY version) AS valid_to, count(*) AS reports
FROM numbered
GROUP BY driver_id, version, driver_name, vehicle_type, shift_start, shift_duration
