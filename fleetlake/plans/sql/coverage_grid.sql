SELECT floor(round(latitude * 1e6) / 5000)::INT AS cell_y, floor(round(longitude * 1e6) / 5000)::INT AS cell_x,
       count(*) AS reports, count(DISTINCT driver_id) AS drivers, count(*) / sum(count(*)) OVER () AS share
FROM driver_updates
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2
