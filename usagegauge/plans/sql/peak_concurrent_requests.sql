WITH delivered AS (
    SELECT a.model, a."timestamp" AS started, a."timestamp" + to_milliseconds(greatest(a.duration_ms, 0)) AS ended,
           CASE WHEN p.log_event_id IS NULL THEN 1
                ELSE row_number() OVER (PARTITION BY p.log_event_id, a.session_id, a.user_id, a.email, a."timestamp", a.model,
                                        a.input_tokens, a.output_tokens, a.cache_creation_tokens, a.cache_read_tokens,
                                        a.cost_usd, a.duration_ms) END AS delivery
    FROM x_api_requests a JOIN passed p USING (line_id, item_pos)
    WHERE a.session_id IS NOT NULL AND a.user_id IS NOT NULL AND a."timestamp" IS NOT NULL AND a.model IS NOT NULL
      AND a.input_tokens IS NOT NULL AND a.output_tokens IS NOT NULL AND a.cost_usd IS NOT NULL AND a.duration_ms IS NOT NULL
),
once AS MATERIALIZED (
    SELECT row_number() OVER () AS request, model, started, ended FROM delivered WHERE delivery = 1
),
running AS (
    SELECT a.request, a.model, a.started, count(*) AS n
    FROM once a JOIN once b ON a.model = b.model AND b.started <= a.started AND b.ended >= a.started
    GROUP BY 1, 2, 3
)
SELECT model, CAST(started AS DATE) AS date, CAST(count(*) AS BIGINT) AS request_count,
       CAST(max(n) AS BIGINT) AS peak_requests, arg_min(started, (-n, started)) AS peak_at
FROM running GROUP BY 1, 2
