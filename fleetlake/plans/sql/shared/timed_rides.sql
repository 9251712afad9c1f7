SELECT *, hour(event_time)::INT AS hour
FROM (SELECT *, $event_time AS event_time FROM rides)
WHERE event_time IS NOT NULL
