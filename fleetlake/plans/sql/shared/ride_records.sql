WITH payloads AS (
    SELECT *, ['string', 'string', 'string', 'optional', 'double', 'double', 'double', 'double', 'string', 'string',
               'float', 'float', 'float', 'float', 'float', 'float', 'float', 'string', 'float'] AS layout
    FROM ride_messages
)
SELECT f[1] AS request_id, f[2] AS passenger_id, f[3] AS passenger_name, f[4] AS driver_name,
       f[5]::DOUBLE AS pickup_latitude, f[6]::DOUBLE AS pickup_longitude,
       f[7]::DOUBLE AS destination_latitude, f[8]::DOUBLE AS destination_longitude,
       f[9] AS timestamp, f[10] AS vehicle_type,
       f[11]::FLOAT AS surge_multiplier, f[12]::FLOAT AS traffic_delay_multiplier,
       f[13]::FLOAT AS pickup_distance_km, f[14]::FLOAT AS pickup_eta_min,
       f[15]::FLOAT AS distance_km, f[16]::FLOAT AS estimated_ride_time_min,
       f[17]::FLOAT AS fare_euros, f[18] AS payment_method, f[19]::FLOAT AS driver_rating_given,
       msg_partition, msg_offset, msg_time
FROM ($avro_fields)
