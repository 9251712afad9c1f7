SELECT ride_date, vehicle_type, payment_method, count(*) AS total_rides, sum(fare_euros) AS revenue_euros,
       avg(fare_euros) AS avg_fare, count(*) FILTER (nullif(surge_multiplier, 'NaN') > 1) AS surged_rides
FROM (SELECT DISTINCT *, event_time::DATE AS ride_date FROM ($timed_rides) WHERE isfinite(fare_euros))
GROUP BY CUBE (ride_date, vehicle_type, payment_method)
HAVING count(*) > 0
