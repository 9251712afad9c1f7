SELECT msg_partition, msg_offset, request_id, timestamp, fare_euros
FROM ($ride_records) r
WHERE NOT EXISTS (
    SELECT 1 FROM ride_messages backlog
    WHERE backlog.msg_partition = r.msg_partition AND backlog.msg_offset >= r.msg_offset
      AND backlog.msg_time < TIMESTAMPTZ '2025-04-08 00:00:00+00'
)
