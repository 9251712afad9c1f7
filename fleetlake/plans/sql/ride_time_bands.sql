SELECT request_id, hour,
       CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 20 THEN 'heavy'
            WHEN hour BETWEEN 12 AND 14 THEN 'moderate' WHEN hour IS NOT NULL THEN 'light' END AS traffic_band,
       CASE traffic_band WHEN 'heavy' THEN 1.4e0 WHEN 'moderate' THEN 1.2e0 WHEN 'light' THEN 1.0e0 END AS traffic_low,
       CASE traffic_band WHEN 'heavy' THEN 2.0e0 WHEN 'moderate' THEN 1.4e0 WHEN 'light' THEN 1.1e0 END AS traffic_high,
       CASE WHEN hour BETWEEN 6 AND 9 OR hour BETWEEN 17 AND 20 THEN 'peak' WHEN hour IN (22, 23, 0, 1) THEN 'night'
            WHEN hour BETWEEN 12 AND 14 THEN 'lunch' WHEN hour IS NOT NULL THEN 'off_peak' END AS demand_band,
       CASE WHEN isfinite(traffic) THEN traffic BETWEEN traffic_low AND traffic_high END AS traffic_as_expected
FROM (
    SELECT request_id, hour($event_time)::INT AS hour, round(traffic_delay_multiplier::DOUBLE * 100) / 100 AS traffic
    FROM rides
)
