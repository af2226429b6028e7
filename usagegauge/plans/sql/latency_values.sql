SELECT model, duration_ms FROM api_requests
