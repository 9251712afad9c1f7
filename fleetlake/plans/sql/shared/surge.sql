-- In whole hundredths, from the columns demand, supply and window_start.
least(350, CASE WHEN hour(window_start) BETWEEN 7 AND 10 OR hour(window_start) BETWEEN 17 AND 21 THEN 130
                WHEN hour(window_start) IN (22, 23, 0, 1, 2) THEN 180 ELSE 100 END
           - 100 + if(supply = 0, 500, (200 * demand + supply) // (2 * supply))) / 100
