WITH used AS (
    SELECT DISTINCT * FROM activity_log WHERE account_id IS NOT NULL AND occurred_at < '2024-07-01'
), types AS (
    SELECT account_id, list(event_type ORDER BY uses DESC, event_type)[:2] AS top_event_types
    FROM (SELECT account_id, event_type, count(*) AS uses FROM used GROUP BY ALL)
    GROUP BY account_id
)
SELECT account_id, count(*) AS events,
       count(*) FILTER (occurred_at >= DATE '2024-07-01' - 7) AS events_7d,
       count(*) FILTER (occurred_at >= DATE '2024-07-01' - 30) AS events_30d,
       count(*) FILTER (occurred_at >= DATE '2024-07-01' - 90) AS events_90d,
       count(DISTINCT nullif(device_id, '')) AS devices,
       max(occurred_at) AS last_seen_at,
       last(event_type ORDER BY occurred_at, event_id) AS last_event_type,
       top_event_types
FROM used JOIN types USING (account_id)
GROUP BY account_id, top_event_types
