WITH occupied AS (
    SELECT floor(round(latitude * 1e6) / 5000)::INT AS cell_y, floor(round(longitude * 1e6) / 5000)::INT AS cell_x,
           count(*) AS found
    FROM driver_updates WHERE $position_in_area GROUP BY 1, 2
),
rectangle AS (
    SELECT cell_y, unnest(columns)::INT AS cell_x
    FROM (SELECT unnest(generate_series(min(cell_y), max(cell_y)))::INT AS cell_y,
                 generate_series(min(cell_x), max(cell_x)) AS columns FROM occupied)
)
SELECT *, CASE WHEN rank_share <= 0.2e0 THEN 'cold' WHEN rank_share >= 0.8e0 THEN 'hot' ELSE 'normal' END AS zone
FROM (
    SELECT cell_y, cell_x, coalesce(found, 0) AS reports, percent_rank() OVER (ORDER BY reports) AS rank_share
    FROM rectangle LEFT JOIN occupied USING (cell_y, cell_x)
)
