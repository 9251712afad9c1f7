SELECT driver_name, unnest(['avg_distance_km', 'avg_duration_min']) AS metric,
       unnest([avg_distance_km, avg_duration_min]) AS value
FROM (
    SELECT driver_name, $workload_figures FROM rides WHERE driver_name IS NOT NULL
    GROUP BY driver_name ORDER BY rides_served DESC, driver_name LIMIT 10
)
