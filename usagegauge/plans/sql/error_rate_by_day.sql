WITH r AS (SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n FROM api_requests GROUP BY 1),
     e AS (SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n FROM api_errors GROUP BY 1)
SELECT r.date, CAST(r.n AS BIGINT) AS request_count, CAST(coalesce(e.n, 0) AS BIGINT) AS error_count,
       CAST(coalesce(e.n, 0) AS DOUBLE) / r.n AS error_rate
FROM r LEFT JOIN e ON r.date = e.date ORDER BY r.date
