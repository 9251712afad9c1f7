SELECT floor(round(pickup_latitude * 1e6) / 10000)::INT AS cell_y,
       floor(round(pickup_longitude * 1e6) / 10000)::INT AS cell_x,
       count(*) AS total_rides, avg(nullif(surge_multiplier, 'NaN')) AS avg_surge
FROM rides
WHERE pickup_latitude BETWEEN -90 AND 90 AND pickup_longitude BETWEEN -180 AND 180
GROUP BY 1, 2
