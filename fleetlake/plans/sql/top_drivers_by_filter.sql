SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, driver_name)::INT AS place,
       driver_name, $workload_figures
FROM dashboard_filters JOIN ($timed_rides) ON $filter_selects
WHERE driver_name IS NOT NULL
GROUP BY filter_id, top_n, driver_name
QUALIFY place <= top_n
