SELECT * EXCLUDE (msg_partition, msg_offset, in_lake),
       CASE WHEN in_lake THEN 'kept' WHEN bool_or(in_lake) OVER (PARTITION BY driver_id) THEN 'updated'
            ELSE 'inserted' END AS change
FROM (SELECT *, true AS in_lake FROM ($reports) UNION ALL SELECT *, false FROM ($driver_records))
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY $newest_first, in_lake DESC) = 1
