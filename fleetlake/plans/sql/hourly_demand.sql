SELECT hour, count(*) AS requested_rides FROM ($timed_rides) GROUP BY hour ORDER BY hour
