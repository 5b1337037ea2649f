SELECT account_id,
       count(*) AS events,
       count(*) FILTER (event_type = 'checkout') AS checkouts,
       sum(greatest(dwell_ms, 0))::BIGINT AS dwell_ms,
       min(occurred_at) AS first_seen_at,
       max(occurred_at) AS last_seen_at,
       count(DISTINCT occurred_at::DATE) AS active_days,
       max(received_at)::DATE AS last_load
FROM (SELECT DISTINCT * FROM activity_log WHERE account_id IS NOT NULL)
GROUP BY account_id
