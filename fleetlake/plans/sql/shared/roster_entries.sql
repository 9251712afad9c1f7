WITH listed AS (
    SELECT file_name, exported_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, CASE WHEN json_valid(json_text) THEN try_cast(json_text::JSON AS JSON[]) END AS entries
          FROM roster_files)
),
typed AS (
    SELECT *, list_transform(
        ['/driver_id', '/driver_name', '/vehicle_type', '/status', '/shift_start', '/shift_duration',
         '/location/latitude', '/location/longitude', '/location'],
        lambda member: coalesce(json_type(entry, member), 'NULL')) AS types
    FROM listed
)
SELECT file_name, exported_at, place, entry ->> 'driver_id' AS driver_id, entry ->> 'driver_name' AS driver_name,
       entry ->> 'vehicle_type' AS vehicle_type,
       try_cast(entry ->> '/location/latitude' AS DOUBLE) AS latitude,
       try_cast(entry ->> '/location/longitude' AS DOUBLE) AS longitude,
       entry ->> 'status' AS status,
       try_cast(entry ->> 'shift_start' AS INT) AS shift_start,
       try_cast(entry ->> 'shift_duration' AS INT) AS shift_duration
FROM typed
QUALIFY bool_and(json_type(entry) IS NOT DISTINCT FROM 'OBJECT'
                 AND list_has_all(['NULL', 'VARCHAR'], types[1:4])
                 AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], types[5:6])
                 AND (types[5] = 'NULL') = (shift_start IS NULL) AND (types[6] = 'NULL') = (shift_duration IS NULL)
                 AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], types[7:8])
                 AND types[9] IN ('NULL', 'OBJECT')) OVER (PARTITION BY file_name)
