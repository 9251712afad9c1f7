SELECT DISTINCT *, 'lake' AS origin FROM rides
UNION ALL
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time), 'feed'
FROM ($ride_records)
WHERE request_id NOT IN (SELECT request_id FROM rides)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY msg_time, msg_offset, msg_partition) = 1
