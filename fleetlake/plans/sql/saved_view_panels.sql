WITH selected AS (SELECT * FROM dashboard_filters JOIN ($timed_rides) ON $filter_selects),
peaks AS (
    SELECT filter_id, hour AS peak FROM selected GROUP BY filter_id, hour
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, hour) = 1
),
tiles AS (
    SELECT filter_id, coalesce(total_rides, 0) AS rides, peak,
           if(peak IS NULL, 0, avg_fare) AS fare, if(peak IS NULL, 0, avg_eta_to_pickup) AS eta
    FROM dashboard_filters
    LEFT JOIN (SELECT filter_id, $ride_figures FROM selected GROUP BY filter_id) USING (filter_id)
    LEFT JOIN peaks USING (filter_id)
),
drivers AS (
    SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, driver_name)::INT AS place,
           driver_name, $workload_figures, printf('%.2f', avg_rating)::DOUBLE AS rating
    FROM selected WHERE driver_name IS NOT NULL
    GROUP BY filter_id, top_n, driver_name
    QUALIFY place <= top_n
)
SELECT filter_id, 0 AS place, 'total_rides' AS metric, NULL::VARCHAR AS driver_name, rides::DOUBLE AS value,
       rides::VARCHAR AS label FROM tiles
UNION ALL SELECT filter_id, 0, 'avg_fare', NULL, fare, coalesce(printf('%.2f', nullif(fare, 'NaN')), 'nan') FROM tiles
UNION ALL SELECT filter_id, 0, 'avg_eta', NULL, eta, coalesce(printf('%.1f', nullif(eta, 'NaN')), 'nan') FROM tiles
UNION ALL SELECT filter_id, 0, 'peak_hour', NULL, peak, coalesce(peak || ':00', '-') FROM tiles
UNION ALL SELECT filter_id, place, 'rides_served', driver_name, rides_served, NULL FROM drivers
UNION ALL SELECT filter_id, place, 'avg_distance_km', driver_name, avg_distance_km, NULL FROM drivers
UNION ALL SELECT filter_id, place, 'avg_duration_min', driver_name, avg_duration_min, NULL FROM drivers
UNION ALL SELECT filter_id, place, 'rating', driver_name, rating,
                 CASE WHEN rating < 2 THEN 'low' WHEN rating < 4 THEN 'mid' WHEN rating >= 4 THEN 'high' END
FROM drivers
