SELECT from_y, from_x, to_y, to_x, count(*) AS total_rides,
       count(*) / sum(count(*)) OVER (PARTITION BY from_y, from_x) AS origin_share,
       avg(nullif(estimated_ride_time_min, 'NaN')) AS avg_duration_min, avg(nullif(fare_euros, 'NaN')) AS avg_fare
FROM ($routed_rides)
GROUP BY from_y, from_x, to_y, to_x
