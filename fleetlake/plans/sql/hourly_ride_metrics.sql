SELECT * EXCLUDE (avg_rating) FROM (SELECT hour, $ride_figures FROM ($timed_rides) GROUP BY hour) ORDER BY hour
