SELECT request_id, CASE WHEN rounded < 3 THEN 3 WHEN rounded > 5 THEN 5 ELSE rounded END AS driver_rating_given,
       rounded NOT BETWEEN 3 AND 5 AS clamped
FROM (
    -- Only eighths can be exactly halfway between two hundredths.
    SELECT request_id, CASE WHEN raw_rating * 8 % 2 = 1 THEN round_even(raw_rating * 100, 0) / 100
                            WHEN NOT isnan(raw_rating) THEN printf('%.2f', raw_rating)::DOUBLE END AS rounded
    FROM trip_requests
)
