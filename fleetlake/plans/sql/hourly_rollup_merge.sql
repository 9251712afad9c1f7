SELECT date_trunc('hour', $event_time) AS hour_start, vehicle_type, count(*) AS total_rides,
       avg(nullif(fare_euros, 'NaN')) AS avg_fare, avg(nullif(pickup_eta_min, 'NaN')) AS avg_eta
FROM ($merged_rides) WHERE hour_start IS NOT NULL GROUP BY 1, 2
