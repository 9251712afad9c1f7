SELECT from_y, from_x, to_y, to_x, count(*) AS approx_rides, (sum(count(*)) OVER ())::BIGINT AS all_rides
FROM ($routed_rides)
GROUP BY from_y, from_x, to_y, to_x
QUALIFY 1000 * approx_rides > all_rides
