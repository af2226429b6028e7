WITH days AS (
    SELECT CAST(dayofweek("timestamp") AS INTEGER) AS day_of_week, CAST(count(*) AS BIGINT) AS request_count,
           CAST(sum(input_tokens + output_tokens) AS BIGINT) AS total_tokens,
           CAST(sum(cost_usd) AS DOUBLE) AS total_cost,
           ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'][dayofweek("timestamp") + 1] AS day_name
    FROM api_requests GROUP BY 1, 5
)
SELECT *, CAST(CASE day_of_week WHEN 0 THEN 7 ELSE day_of_week END AS INTEGER) AS day_rank
FROM days ORDER BY day_rank
