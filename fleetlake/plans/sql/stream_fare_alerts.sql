SELECT msg_partition, msg_offset, request_id, driver_name, cents / 100 AS fare_euros, fence / 100 AS fence_euros
FROM (SELECT *, $ride_hundredths, ($fence_cents) AS fence FROM ($ride_records))
WHERE $in_cohort AND cents > fence
