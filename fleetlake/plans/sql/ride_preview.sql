SELECT * FROM rides ORDER BY request_id LIMIT 20
