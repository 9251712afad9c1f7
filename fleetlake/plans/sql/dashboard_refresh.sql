WITH hours AS (
    SELECT hour, $ride_figures, (SELECT count(*) FROM driver_updates WHERE shift_start = hour) AS active_drivers
    FROM ($timed_rides) GROUP BY hour
),
drivers AS (
    SELECT driver_name, $workload_figures FROM ($timed_rides) WHERE driver_name IS NOT NULL
    GROUP BY driver_name ORDER BY rides_served DESC, driver_name LIMIT 10
)
SELECT 'kpi' AS panel, 'all' AS item, unnest(['total_rides', 'avg_fare', 'avg_eta', 'peak_hour']) AS metric,
       unnest([total_rides, avg_fare, avg_eta, peak_hour]) AS value
FROM ($headline_figures)
UNION ALL
SELECT 'hourly', hour::VARCHAR,
       unnest(['total_rides', 'avg_fare', 'avg_eta', 'avg_traffic', 'avg_rating', 'active_drivers']),
       unnest([total_rides, avg_fare, avg_eta_to_pickup, avg_traffic_congest, avg_rating, active_drivers])
FROM hours
UNION ALL
SELECT 'drivers', driver_name, unnest(['rides_served', 'avg_distance_km', 'avg_duration_min', 'avg_rating']),
       unnest([rides_served, avg_distance_km, avg_duration_min, avg_rating])
FROM drivers
UNION ALL
SELECT 'map', 'center', unnest(['latitude', 'longitude']), unnest([latitude, longitude]) FROM ($centroid)
