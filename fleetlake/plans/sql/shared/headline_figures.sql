SELECT count(*) AS total_rides,
       if(count(*) = 0, 0, avg(nullif(fare_euros, 'NaN'))) AS avg_fare,
       if(count(*) = 0, 0, avg(nullif(pickup_eta_min, 'NaN'))) AS avg_eta,
       (SELECT hour FROM ($timed_rides) GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1) AS peak_hour
FROM ($timed_rides)
