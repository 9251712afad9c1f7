round(distance_km::DOUBLE * 100) AS km_100,
round(traffic_delay_multiplier::DOUBLE * 100) AS traffic_100,
round(fare_euros::DOUBLE * 100) AS cents
