SELECT *, hour(event_time) AS hour FROM (SELECT DISTINCT *, $event_time AS event_time FROM trip_requests)
