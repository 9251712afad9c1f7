WITH RECURSIVE aliases AS (SELECT DISTINCT driver_id, driver_name FROM driver_updates),
reached AS (
    SELECT driver_id, driver_id AS other FROM aliases
    UNION
    SELECT reached.driver_id, namesake.driver_id
    FROM reached JOIN aliases own ON own.driver_id = other JOIN aliases namesake USING (driver_name)
),
members AS (SELECT driver_id, min(other) AS group_id, count(DISTINCT other) AS group_drivers FROM reached GROUP BY 1),
sizes AS (
    SELECT group_id, count(DISTINCT driver_name) AS group_names, count(DISTINCT request_id) AS group_rides
    FROM members JOIN aliases USING (driver_id) LEFT JOIN rides USING (driver_name) GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
