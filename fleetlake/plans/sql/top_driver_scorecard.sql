SELECT row_number() OVER (ORDER BY rides_served DESC, driver_name)::INT AS place, driver_name, rides_served,
       floor(avg_rating * 100 + 0.5 + 1e-10) / 100 AS rating,
       CASE WHEN rating < 2 THEN 'low' WHEN rating < 4 THEN 'mid' WHEN rating >= 4 THEN 'high' END AS band
FROM (SELECT driver_name, $workload_figures FROM rides WHERE driver_name IS NOT NULL GROUP BY driver_name)
QUALIFY place <= 10
