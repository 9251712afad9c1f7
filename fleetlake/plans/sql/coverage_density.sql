WITH spread AS (
    SELECT floor(round(latitude * 1e6) / 2000) AS y, floor(round(longitude * 1e6) / 2000) AS x,
           place // 7 - 3 AS dy, place % 7 - 3 AS dx
    FROM (SELECT latitude, longitude, unnest(range(49)) AS place FROM driver_updates WHERE $position_in_area)
)
SELECT (y + dy)::INT AS cell_y, (x + dx)::INT AS cell_x, count(*) FILTER (dy = 0 AND dx = 0) AS reports,
       sum(exp(-(dy * dy + dx * dx) / 4.5))
           / (SELECT sum(exp(-((range // 7 - 3) ^ 2 + (range % 7 - 3) ^ 2) / 4.5)) FROM range(49)) AS density
FROM spread GROUP BY 1, 2
