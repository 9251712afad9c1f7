SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM ($ride_records)
