count(*) AS rides_served,
avg(nullif(distance_km, 'NaN')) AS avg_distance_km,
avg(nullif(estimated_ride_time_min, 'NaN')) AS avg_duration_min,
avg(nullif(driver_rating_given, 'NaN')) AS avg_rating
