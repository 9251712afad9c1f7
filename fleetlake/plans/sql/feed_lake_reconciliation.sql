WITH sent_rides AS ($ride_records),
sent_reports AS ($driver_records),
unchanged_rides AS (
    SELECT * EXCLUDE (msg_time) FROM sent_rides
    INTERSECT SELECT rides.*, msg_partition, msg_offset FROM rides JOIN sent_rides USING (request_id)
),
unchanged_reports AS (SELECT * FROM sent_reports INTERSECT SELECT * FROM ($reports)),
findings AS (
    SELECT 'rides' AS feed, msg_partition, msg_offset, 1 AS level FROM ride_messages
    UNION ALL SELECT 'rides', msg_partition, msg_offset, 2 FROM sent_rides
    UNION ALL SELECT 'rides', msg_partition, msg_offset, 3 FROM sent_rides SEMI JOIN rides USING (request_id)
    UNION ALL SELECT 'rides', msg_partition, msg_offset, 4 FROM unchanged_rides
    UNION ALL SELECT 'drivers', msg_partition, msg_offset, 1 FROM driver_messages
    UNION ALL SELECT 'drivers', msg_partition, msg_offset, 2 FROM sent_reports
    UNION ALL SELECT 'drivers', msg_partition, msg_offset, 3
              FROM sent_reports SEMI JOIN driver_updates USING (msg_partition, msg_offset)
    UNION ALL SELECT 'drivers', msg_partition, msg_offset, 4 FROM unchanged_reports
),
verdicts AS (
    SELECT feed, msg_partition, msg_offset, ['broken', 'missing', 'differs', 'stored'][max(level)] AS verdict
    FROM findings GROUP BY 1, 2, 3
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset)
              - row_number() OVER (PARTITION BY feed, msg_partition, verdict ORDER BY msg_offset) AS run
    FROM verdicts
)
SELECT feed, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, verdict,
       count(*) AS messages
FROM numbered GROUP BY feed, msg_partition, verdict, run
