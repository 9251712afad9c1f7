SELECT * EXCLUDE (msg_partition, msg_offset) FROM ($reports)
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY $newest_first) = 1
