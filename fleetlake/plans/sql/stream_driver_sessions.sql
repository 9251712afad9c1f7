WITH flagged AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time) + INTERVAL 30 MINUTE
                  AS after_pause
    FROM ($reports)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY driver_id ORDER BY event_time) AS pauses FROM flagged
)
SELECT driver_id, min(event_time) AS first_report, max(event_time) AS last_report, count(*) AS reports,
       count(*) FILTER (status = 'busy') AS busy_reports
FROM numbered GROUP BY driver_id, pauses
