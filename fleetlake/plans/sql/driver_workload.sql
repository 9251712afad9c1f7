SELECT driver_name, $workload_figures FROM rides WHERE driver_name IS NOT NULL GROUP BY driver_name
