event_time DESC, msg_offset DESC, msg_partition DESC
