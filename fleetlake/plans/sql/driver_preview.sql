SELECT * FROM ($reports) ORDER BY event_time, msg_offset, msg_partition LIMIT 5
