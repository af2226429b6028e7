WITH delivered AS (
    SELECT a.* EXCLUDE (line_id, item_pos), p.log_event_id,
           CASE WHEN p.log_event_id IS NULL THEN 1
                ELSE row_number() OVER (PARTITION BY p.log_event_id, a.session_id, a.user_id, a.email, a."timestamp", a.model,
                                        a.input_tokens, a.output_tokens, a.cache_creation_tokens, a.cache_read_tokens,
                                        a.cost_usd, a.duration_ms) END AS delivery
    FROM x_api_requests a JOIN passed p USING (line_id, item_pos)
    WHERE a.session_id IS NOT NULL AND a.user_id IS NOT NULL AND a."timestamp" IS NOT NULL AND a.model IS NOT NULL
      AND a.input_tokens IS NOT NULL AND a.output_tokens IS NOT NULL AND a.cost_usd IS NOT NULL AND a.duration_ms IS NOT NULL
)
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, e.practice,
       CAST(count(*) FILTER (delivery = 1) AS BIGINT) AS request_count,
       CAST(coalesce(sum(input_tokens + output_tokens) FILTER (delivery = 1), 0) AS BIGINT) AS total_tokens,
       CAST(coalesce(sum(cost_usd) FILTER (delivery = 1), 0) AS DOUBLE) AS total_cost,
       CAST(count(*) FILTER (delivery > 1) AS BIGINT) AS repeat_count,
       CAST(coalesce(sum(cost_usd) FILTER (delivery > 1), 0) AS DOUBLE) AS repeat_cost
FROM delivered d LEFT JOIN employees e ON d.email = e.email
GROUP BY 1, 2
