WITH held AS (
    SELECT *, least(15, (epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time)) / 60e6) AS held_minutes
    FROM (SELECT DISTINCT * FROM ($reports))
    WINDOW in_order AS (PARTITION BY driver_id ORDER BY event_time, msg_offset, msg_partition)
)
SELECT driver_id, event_time::DATE AS report_date, count(*) AS reports,
       sum(if(status = 'busy', held_minutes, 0)) AS busy_minutes,
       sum(if(status = 'available', held_minutes, 0)) AS available_minutes,
       busy_minutes / nullif(busy_minutes + available_minutes, 0) AS utilization
FROM held GROUP BY 1, 2
