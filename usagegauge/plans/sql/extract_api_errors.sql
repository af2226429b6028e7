SELECT * FROM x_api_errors
