$merged_rides
