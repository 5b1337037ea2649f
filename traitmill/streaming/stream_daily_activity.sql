SELECT account_id, occurred_at::DATE AS day, count(*) AS events,
       count(*) FILTER (event_type = 'checkout') AS checkouts,
       sum(greatest(dwell_ms, 0))::BIGINT AS dwell_ms
FROM (SELECT DISTINCT * FROM activity_log WHERE account_id IS NOT NULL)
WHERE received_at BETWEEN occurred_at - INTERVAL 5 MINUTE AND occurred_at + INTERVAL 72 HOUR
GROUP BY account_id, day
