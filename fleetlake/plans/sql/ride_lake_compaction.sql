SELECT coalesce(event_time::DATE::VARCHAR, 'invalid') AS ride_day, sum(copies)::BIGINT AS rows_before,
       count(*) AS rows_after, sum(if(isfinite(fare_euros), fare_euros, 0)) AS fare_sum,
       min(event_time) AS first_ride, max(event_time) AS last_ride
FROM (SELECT request_id, fare_euros, $event_time AS event_time, count(*) AS copies FROM rides GROUP BY 1, 2, 3)
GROUP BY 1
