SELECT 'rides' AS feed, msg_partition, msg_offset, request_id IS NOT NULL AS decodes
FROM ride_messages LEFT JOIN ($ride_records) USING (msg_partition, msg_offset)
UNION ALL
SELECT 'drivers', msg_partition, msg_offset, driver_id IS NOT NULL
FROM driver_messages LEFT JOIN ($driver_records) USING (msg_partition, msg_offset)
