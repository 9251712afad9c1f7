WITH pickups AS (
    SELECT request_id, pickup_latitude AS lat1, pickup_longitude AS lon1,
           time_bucket(INTERVAL 15 MINUTE, event_time) - INTERVAL 15 MINUTE AS window_start
    FROM ($requests) WHERE event_time IS NOT NULL AND $pickup_in_area
),
waiting AS (
    SELECT driver_id, latitude AS lat2, longitude AS lon2, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start
    FROM ($reports)
    QUALIFY row_number() OVER (PARTITION BY driver_id, window_start ORDER BY $newest_first) = 1
        AND status = 'available' AND $position_in_area
),
point_pairs AS (
    SELECT * FROM pickups JOIN waiting USING (window_start) WHERE abs(lat1 - lat2) < 0.03 AND abs(lon1 - lon2) < 0.04
),
nearest AS (
    SELECT request_id, driver_id, km AS distance_km
    FROM point_pairs JOIN ($geodesics) USING (lat1, lon1, lat2, lon2) WHERE km <= 3
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY km, driver_id) = 1
)
SELECT request_id, driver_id, distance_km FROM pickups LEFT JOIN nearest USING (request_id)
