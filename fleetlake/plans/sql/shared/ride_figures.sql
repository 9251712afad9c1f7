count(*) AS total_rides,
avg(nullif(pickup_eta_min, 'NaN')) AS avg_eta_to_pickup,
avg(nullif(fare_euros, 'NaN')) AS avg_fare,
avg(nullif(traffic_delay_multiplier, 'NaN')) AS avg_traffic_congest,
avg(nullif(driver_rating_given, 'NaN')) AS avg_rating
