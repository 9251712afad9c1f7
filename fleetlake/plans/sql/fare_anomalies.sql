SELECT request_id, km_100 / 100 AS distance_km, traffic_100 / 100 AS traffic_delay_multiplier,
       cents / 100 AS fare_euros, fence / 100 AS fence_euros
FROM (SELECT DISTINCT request_id, $ride_hundredths, ($fence_cents) AS fence FROM rides)
WHERE $in_cohort AND cents > fence
