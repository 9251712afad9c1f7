SELECT shift_start, count(*) AS active_drivers FROM driver_updates GROUP BY shift_start ORDER BY shift_start
