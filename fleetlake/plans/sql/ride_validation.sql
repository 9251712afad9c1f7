SELECT request_id, rule, count(*) AS copies
FROM (
    SELECT request_id, unnest([
        CASE WHEN $event_time IS NULL THEN 'bad_timestamp' END,
        CASE WHEN NOT ($pickup_in_area AND $destination_in_area) THEN 'outside_area' END,
        CASE WHEN vehicle_type NOT IN (SELECT vehicle_type FROM vehicle_tariffs) THEN 'unknown_class' END,
        CASE WHEN payment_method NOT IN ('Credit Card', 'Cash', 'Digital Wallet', 'Voucher') THEN 'unknown_payment' END,
        CASE WHEN fare_euros < 4 OR NOT isfinite(fare_euros) THEN 'bad_fare' END,
        CASE WHEN surge_multiplier < 0 OR surge_multiplier > 3.5 OR isnan(surge_multiplier) THEN 'bad_surge' END,
        CASE WHEN distance_km < 0 OR NOT isfinite(distance_km) THEN 'bad_distance' END,
        CASE WHEN nullif(driver_rating_given, 'NaN') NOT BETWEEN 3 AND 5 THEN 'bad_rating' END
    ]) AS rule
    FROM rides
)
WHERE rule IS NOT NULL GROUP BY request_id, rule
