WITH prompts AS (
    SELECT row_number() OVER () AS prompt, session_id, "timestamp" FROM user_prompts WHERE session_id <> ''
),
followed AS (
    SELECT arg_min({'model': r.model, 'ms': epoch_us(r."timestamp" - p."timestamp") / 1000.0},
                   {'t': r."timestamp", 'm': r.model}) AS following
    FROM prompts p JOIN api_requests r ON r.session_id = p.session_id AND r."timestamp" >= p."timestamp"
    GROUP BY prompt
)
SELECT following.model AS model, CAST(count(*) AS BIGINT) AS prompt_count,
       quantile_cont(CAST(following.ms AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(following.ms AS DOUBLE), 0.75) AS p75,
       quantile_cont(CAST(following.ms AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(following.ms AS DOUBLE), 0.95) AS p95,
       quantile_cont(CAST(following.ms AS DOUBLE), 0.99) AS p99
FROM followed GROUP BY 1
