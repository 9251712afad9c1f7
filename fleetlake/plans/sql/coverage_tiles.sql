SELECT zoom, floor((longitude + 180) / 360 * 2 ^ zoom)::INT AS tile_x,
       floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ^ zoom)::INT AS tile_y,
       count(*) AS reports, count(*) FILTER (status = 'available') AS available_reports,
       count(DISTINCT driver_id) AS drivers
FROM (SELECT *, unnest(range(11, 18))::INT AS zoom FROM driver_updates WHERE $position_in_area)
GROUP BY 1, 2, 3
