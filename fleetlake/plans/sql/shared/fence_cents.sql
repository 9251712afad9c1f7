SELECT 2.5e0 * quantile_cont(cents, 0.75) - 1.5e0 * quantile_cont(cents, 0.25)
FROM (SELECT DISTINCT request_id, $ride_hundredths FROM rides)
WHERE $in_cohort
