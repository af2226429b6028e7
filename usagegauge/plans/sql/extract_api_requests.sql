SELECT * FROM x_api_requests
