-- The 95th-percentile response time per day and route, by nearest rank.
SELECT requested_at::DATE AS request_date, route, count(*) AS requests,
       list(duration_ms ORDER BY duration_ms)[ceil(95 * count(*) / 100)::BIGINT] AS p95_ms,
       count(*) FILTER (duration_ms >= 300) AS slow_requests,
       p95_ms < 300 AS target_met
FROM (SELECT DISTINCT * FROM api_requests WHERE duration_ms IS NOT NULL)
GROUP BY request_date, route
