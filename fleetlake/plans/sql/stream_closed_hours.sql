-- The result when the whole topic arrives in one batch, so that no ride is dropped as late.
WITH timed AS (SELECT fare_euros, $event_time AS event_time FROM ($ride_records))
SELECT date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_rides, avg(nullif(fare_euros, 'NaN')) AS avg_fare
FROM timed
WHERE window_start + INTERVAL 70 MINUTE <= (SELECT max(event_time) FROM timed)
GROUP BY 1
