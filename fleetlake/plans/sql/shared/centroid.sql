SELECT count(*) AS reports,
       if(count(*) = 0, 40.42e0, avg(nullif(latitude, 'NaN'))) AS latitude,
       if(count(*) = 0, -3.70e0, avg(nullif(longitude, 'NaN'))) AS longitude
FROM driver_updates
