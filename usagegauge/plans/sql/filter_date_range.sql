SELECT * FROM api_requests
WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'
