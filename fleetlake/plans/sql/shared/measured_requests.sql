-- Each request with its trip's km and its pickup leg; null where an end is unknown or outside the service area.
WITH positions AS (
    SELECT * FROM ($reports) WHERE $position_in_area
    QUALIFY row_number() OVER (PARTITION BY driver_name, event_time ORDER BY $newest_first) = 1
),
located AS (
    SELECT r.*, if(r.event_time IS NULL, NULL, p.latitude) AS latitude, p.longitude
    FROM ($requests) r ASOF LEFT JOIN positions p ON r.driver_name = p.driver_name AND r.event_time > p.event_time
),
point_pairs(lat1, lon1, lat2, lon2) AS (
    SELECT pickup_latitude, pickup_longitude, destination_latitude, destination_longitude
    FROM located WHERE $pickup_in_area AND $destination_in_area
    UNION
    SELECT pickup_latitude, pickup_longitude, latitude, longitude
    FROM located WHERE $pickup_in_area AND latitude IS NOT NULL
),
lengths AS ($geodesics)
SELECT located.*, trip.km, way.km AS leg
FROM located
LEFT JOIN lengths trip ON trip.lat1 = pickup_latitude AND trip.lon1 = pickup_longitude
                      AND trip.lat2 = destination_latitude AND trip.lon2 = destination_longitude
LEFT JOIN lengths way ON way.lat1 = pickup_latitude AND way.lon1 = pickup_longitude
                     AND way.lat2 = latitude AND way.lon2 = longitude
