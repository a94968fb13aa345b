select * exclude (extracted_at, age) from headcount_deliveries where age = 1
