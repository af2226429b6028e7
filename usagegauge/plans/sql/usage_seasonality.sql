WITH used AS (
    SELECT e.practice, CAST(r."timestamp" AS DATE) AS date, r.input_tokens + r.output_tokens AS tokens
    FROM api_requests r LEFT JOIN employees e ON r.email = e.email
    WHERE r."timestamp" >= DATE '2026-01-01' AND r."timestamp" < DATE '2026-04-01'
),
days AS (
    SELECT p.practice, CAST(d.date AS DATE) AS date, CAST(coalesce(sum(u.tokens), 0) AS BIGINT) AS total_tokens
    FROM (SELECT DISTINCT practice FROM used) p
    CROSS JOIN (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS date) d
    LEFT JOIN used u ON u.practice IS NOT DISTINCT FROM p.practice AND u.date = d.date
    GROUP BY p.practice, d.date
),
trends AS (
    SELECT d.practice, d.date, d.total_tokens, CASE WHEN count(*) = 7 THEN sum(n.total_tokens) / 7.0 END AS trend
    FROM days d JOIN days n ON n.practice IS NOT DISTINCT FROM d.practice AND abs(date_diff('day', d.date, n.date)) <= 3
    GROUP BY ALL
),
weekdays AS (
    SELECT practice, dayofweek(date) AS weekday, avg(total_tokens - trend) AS mean FROM trends GROUP BY ALL
),
pattern AS (
    SELECT practice, weekday, mean - avg(mean) OVER (PARTITION BY practice) AS seasonal FROM weekdays
)
SELECT t.practice, t.date, t.total_tokens, CAST(t.trend AS DOUBLE) AS trend, p.seasonal,
       t.total_tokens - t.trend - p.seasonal AS remainder
FROM trends t JOIN pattern p ON p.practice IS NOT DISTINCT FROM t.practice AND p.weekday = dayofweek(t.date)
