WITH listed AS (
    SELECT * FROM ($roster_entries) WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY exported_at DESC, file_name DESC, place DESC) = 1
),
reported AS (SELECT * FROM ($reports) QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY $newest_first) = 1),
compared AS (
    SELECT driver_id, make_timestamp(epoch_us(exported_at)) AS exported_at, event_time AS last_report,
           concat_ws(',', if(l.driver_name = r.driver_name, NULL, 'driver_name'),
                          if(l.vehicle_type = r.vehicle_type, NULL, 'vehicle_type'),
                          if(l.shift_start = r.shift_start, NULL, 'shift_start'),
                          if(l.shift_duration = r.shift_duration, NULL, 'shift_duration')) AS unequal
    FROM listed l FULL JOIN reported r USING (driver_id)
)
SELECT driver_id,
       CASE WHEN last_report IS NULL THEN 'roster_only' WHEN exported_at IS NULL THEN 'feed_only'
            WHEN unequal = '' THEN 'same' ELSE 'differs' END AS verdict,
       if(verdict = 'differs', unequal, NULL) AS differing, exported_at, last_report
FROM compared
