WITH point_pairs AS (
    SELECT driver_id, lag(latitude) OVER in_order AS lat1, lag(longitude) OVER in_order AS lon1,
           latitude AS lat2, longitude AS lon2,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order)) / 3600e6 AS elapsed_hours
    FROM (SELECT DISTINCT * FROM driver_updates WHERE $position_in_area)
    WINDOW in_order AS (PARTITION BY driver_id ORDER BY event_time, msg_offset, msg_partition)
),
steps AS (
    SELECT *, elapsed_hours > 0 AND elapsed_hours <= 0.5 AS is_leg, km / elapsed_hours AS speed
    FROM point_pairs LEFT JOIN ($geodesics) USING (lat1, lon1, lat2, lon2)
)
SELECT driver_id, count(*) AS reports, count(*) FILTER (is_leg) AS legs,
       count(*) FILTER (is_leg AND speed > 60) AS jumps, sum(if(is_leg AND speed <= 60, km, 0)) AS track_km
FROM steps GROUP BY driver_id
