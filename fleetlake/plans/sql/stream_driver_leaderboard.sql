SELECT ride_date, row_number() OVER (PARTITION BY ride_date ORDER BY count(*) DESC, driver_name)::INT AS place,
       driver_name, count(*) AS rides_served, avg(nullif(distance_km, 'NaN')) AS avg_distance_km
FROM (SELECT *, event_time::DATE AS ride_date FROM ($timed_rides) WHERE driver_name IS NOT NULL)
GROUP BY ride_date, driver_name
QUALIFY place <= 10
