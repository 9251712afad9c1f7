SELECT hour, count(nullif(driver_rating_given, 'NaN')) AS rated_rides,
       avg(nullif(driver_rating_given, 'NaN')) AS avg_rating
FROM ($timed_rides) GROUP BY hour ORDER BY hour
