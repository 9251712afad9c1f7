WITH payloads AS (
    SELECT *, ['string', 'string', 'string', 'double', 'double', 'string', 'int', 'int'] AS layout FROM driver_messages
)
SELECT f[1] AS driver_id, f[2] AS driver_name, f[3] AS vehicle_type, f[4]::DOUBLE AS latitude,
       f[5]::DOUBLE AS longitude, f[6] AS status, f[7]::INT AS shift_start, f[8]::INT AS shift_duration,
       msg_time AS event_time, msg_partition, msg_offset
FROM ($avro_fields)
