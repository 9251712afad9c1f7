SELECT feed, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS missing,
       make_timestamp(epoch_us(lag(msg_time) OVER in_order)) AS time_before,
       make_timestamp(epoch_us(msg_time)) AS time_after
FROM (SELECT 'rides' AS feed, * FROM ride_messages UNION ALL SELECT 'drivers', * FROM driver_messages)
WINDOW in_order AS (PARTITION BY feed, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
