(km_100 BETWEEN 0 AND 200 AND traffic_100 <= 110 AND isfinite(traffic_100) AND isfinite(cents))
