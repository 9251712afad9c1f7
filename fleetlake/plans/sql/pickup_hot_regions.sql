WITH RECURSIVE hot AS (
    SELECT floor(round(pickup_latitude * 1e6) / 2000)::INT AS cell_y,
           floor(round(pickup_longitude * 1e6) / 2000)::INT AS cell_x, count(*) AS pickups
    FROM rides WHERE $pickup_in_area GROUP BY 1, 2
    QUALIFY pickups * count(*) OVER () >= 2 * sum(pickups) OVER ()
),
reached AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x, pickups AS their_pickups FROM hot
    UNION
    SELECT reached.cell_y, reached.cell_x, hot.cell_y, hot.cell_x, hot.pickups
    FROM reached JOIN hot ON hot.cell_y BETWEEN y - 1 AND y + 1 AND hot.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, pickups, min([y, x])[1] AS region_y, min([y, x])[2] AS region_x,
       count(*) AS region_cells, sum(their_pickups)::BIGINT AS region_pickups
FROM hot JOIN reached USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, pickups
