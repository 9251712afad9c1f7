WITH counts AS (
    SELECT floor(round(pickup_latitude * 1e6) / 10000)::INT AS cell_y,
           floor(round(pickup_longitude * 1e6) / 10000)::INT AS cell_x,
           date_trunc('hour', event_time) AS hour_start, count(DISTINCT request_id) AS total_rides
    FROM ($timed_rides) WHERE $pickup_in_area GROUP BY 1, 2, 3
),
compared AS (
    SELECT *,
           (SELECT count(DISTINCT past.hour_start::DATE) FROM counts past
            WHERE c.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7)::INT AS history_days,
           (SELECT coalesce(sum(past.total_rides), 0) FROM counts past
            WHERE past.cell_y = c.cell_y AND past.cell_x = c.cell_x AND hour(past.hour_start) = hour(c.hour_start)
              AND c.hour_start::DATE - past.hour_start::DATE BETWEEN 1 AND 7) AS earlier
    FROM counts c
)
SELECT * EXCLUDE (earlier), earlier / nullif(history_days, 0) AS baseline,
       history_days >= 3 AND total_rides >= 5 AND total_rides * history_days >= 3 * earlier AS spike
FROM compared
