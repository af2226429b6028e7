WITH r AS (SELECT model, count(*) AS n FROM api_requests GROUP BY model),
     e AS (SELECT model, count(*) AS n FROM api_errors GROUP BY model)
SELECT coalesce(r.model, e.model) AS model, CAST(coalesce(r.n, 0) AS BIGINT) AS request_count,
       CAST(coalesce(e.n, 0) AS BIGINT) AS error_count,
       CAST(coalesce(e.n, 0) AS DOUBLE) / nullif(coalesce(r.n, 0), 0) AS error_rate
FROM r FULL OUTER JOIN e ON r.model IS NOT DISTINCT FROM e.model
ORDER BY error_count DESC
