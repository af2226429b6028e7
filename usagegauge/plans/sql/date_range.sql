SELECT min(CAST("timestamp" AS DATE)) AS min_date, max(CAST("timestamp" AS DATE)) AS max_date FROM api_requests
