SELECT *, floor(round(pickup_latitude * 1e6) / 10000)::INT AS from_y,
       floor(round(pickup_longitude * 1e6) / 10000)::INT AS from_x,
       floor(round(destination_latitude * 1e6) / 10000)::INT AS to_y,
       floor(round(destination_longitude * 1e6) / 10000)::INT AS to_x
FROM rides WHERE $pickup_in_area AND $destination_in_area
