SELECT feed, msg_partition, count(*) FILTER (decodes) AS stored, count(*) FILTER (NOT decodes) AS quarantined,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM ($message_outcomes) GROUP BY feed, msg_partition
