SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, $ride_figures
FROM (SELECT *, date_trunc('hour', event_time) AS window_start FROM ($timed_rides))
GROUP BY window_start
