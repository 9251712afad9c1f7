WITH selected AS (SELECT * FROM dashboard_filters JOIN ($timed_rides) ON $filter_selects),
peaks AS (
    SELECT filter_id, hour AS peak_hour FROM selected GROUP BY filter_id, hour
    QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, hour) = 1
),
figures AS (SELECT filter_id, $ride_figures FROM selected GROUP BY filter_id)
SELECT filter_id, coalesce(total_rides, 0) AS total_rides, if(peak_hour IS NULL, 0, avg_fare) AS avg_fare,
       if(peak_hour IS NULL, 0, avg_eta_to_pickup) AS avg_eta, peak_hour,
       coalesce(peak_hour || ':00', '-') AS peak_label
FROM dashboard_filters LEFT JOIN figures USING (filter_id) LEFT JOIN peaks USING (filter_id)
