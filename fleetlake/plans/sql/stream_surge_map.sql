SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
       floor(round(pickup_latitude * 1e6) / 10000)::INT AS cell_y,
       floor(round(pickup_longitude * 1e6) / 10000)::INT AS cell_x,
       count(*) AS total_rides, avg(surge_multiplier) AS avg_surge, max(surge_multiplier)::DOUBLE AS max_surge
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ($timed_rides))
WHERE isfinite(surge_multiplier) AND $pickup_in_area
GROUP BY 1, 2, 3
