(pickup_latitude BETWEEN 40.30e0 AND 40.55e0 AND pickup_longitude BETWEEN -3.85e0 AND -3.55e0)
