SELECT *, requested_rides - on_shift_drivers AS gap, requested_rides / nullif(on_shift_drivers, 0) AS ratio
FROM (
    SELECT range::INT AS hour,
           (SELECT count(*) FROM ($timed_rides) r WHERE r.hour = range) AS requested_rides,
           (SELECT count(DISTINCT driver_id) FROM driver_updates
            WHERE ((range - shift_start) % 24 + 24) % 24 < shift_duration) AS on_shift_drivers
    FROM range(24)
)
