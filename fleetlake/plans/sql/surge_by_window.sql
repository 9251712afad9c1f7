WITH events AS (
    SELECT event_time, request_id FROM ($timed_rides)
    UNION ALL BY NAME
    SELECT event_time, if(status = 'available', driver_id, NULL) AS driver_id FROM ($reports)
),
counted AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
           count(DISTINCT request_id) AS demand, count(DISTINCT driver_id) AS supply
    FROM events GROUP BY 1
)
SELECT *, $surge AS surge_multiplier FROM counted
