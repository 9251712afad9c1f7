$driver_records
