-- A payload has its fixed-size fields, its texts, and a zig-zag number for each text's length and each integer.
WITH records AS (
    SELECT 'rides' AS feed, $event_time AS sent, 4 * 8 + 8 * 4 + 1 AS fixed_bytes, []::BIGINT[] AS integers,
           [request_id, passenger_id, passenger_name, driver_name, timestamp, vehicle_type, payment_method] AS texts
    FROM rides
    UNION ALL
    SELECT 'drivers', event_time, 2 * 8, [shift_start, shift_duration], [driver_id, driver_name, vehicle_type, status]
    FROM ($reports)
),
measured AS (SELECT *, list_transform(texts, lambda t: strlen(t)) AS lengths FROM records)
SELECT feed, time_bucket(INTERVAL 5 MINUTE, sent) AS tick_start, count(*) AS messages,
       sum(fixed_bytes + list_sum(lengths) + list_sum(list_transform(
           lengths || integers, lambda n: (len(bin(if(n < 0, -2 * n - 1, 2 * n))) + 6) // 7)))::BIGINT AS payload_bytes
FROM measured GROUP BY 1, 2
