SELECT feed, 'folder' AS source, count(DISTINCT msg_partition) AS partitions,
       count(*) FILTER (decodes) AS stored, count(*) FILTER (NOT decodes) AS quarantined
FROM ($message_outcomes) GROUP BY feed
