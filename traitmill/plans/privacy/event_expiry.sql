SELECT account_id, date_trunc('month', occurred_at)::DATE AS month, event_type,
       count(*) FILTER (NOT expired) AS kept_events, count(*) FILTER (expired) AS expired_events,
       coalesce(sum(dwell_ms) FILTER (expired AND dwell_ms > 0), 0)::BIGINT AS expired_dwell_ms
FROM (SELECT DISTINCT *, received_at < DATE '2024-07-01' - 90 AS expired FROM activity_log)
GROUP BY ALL
