WITH g AS (
    SELECT model, count(*) AS request_count, sum(input_tokens) AS input_tokens,
           sum(cache_creation_tokens) AS cache_creation_tokens, sum(cache_read_tokens) AS cache_read_tokens,
           sum(cost_usd) AS total_cost
    FROM api_requests GROUP BY model
)
SELECT model, CAST(request_count AS BIGINT) AS request_count, CAST(input_tokens AS BIGINT) AS input_tokens,
       CAST(cache_creation_tokens AS BIGINT) AS cache_creation_tokens,
       CAST(cache_read_tokens AS BIGINT) AS cache_read_tokens,
       cache_read_tokens / nullif(CAST(input_tokens + cache_creation_tokens + cache_read_tokens AS DOUBLE), 0)
           AS cache_read_share,
       cache_creation_tokens / nullif(CAST(input_tokens + cache_creation_tokens + cache_read_tokens AS DOUBLE), 0)
           AS cache_creation_share,
       total_cost / nullif(CAST(input_tokens + cache_creation_tokens + cache_read_tokens AS DOUBLE), 0) * 1000
           AS cost_per_1k_prompt_tokens
FROM g ORDER BY request_count DESC
