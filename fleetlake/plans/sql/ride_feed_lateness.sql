SELECT date_trunc('hour', msg_time) AS arrival_hour, count(*) AS messages, count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay > 60) AS over_1_min, count(*) FILTER (delay > 600) AS over_10_min,
       count(*) FILTER (delay > 3600) AS over_1_hour, median(delay) AS median_delay_s, max(delay) AS max_delay_s
FROM (SELECT msg_time, (epoch_us(msg_time) - epoch_us($event_time)) / 1e6 AS delay FROM ($ride_records))
WHERE delay IS NOT NULL GROUP BY 1
