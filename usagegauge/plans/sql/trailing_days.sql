SELECT * FROM api_requests
WHERE CAST("timestamp" AS DATE) >= (SELECT max(CAST("timestamp" AS DATE)) FROM api_requests) - INTERVAL 7 DAY
