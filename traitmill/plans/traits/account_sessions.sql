WITH marked AS (
    SELECT *, coalesce(occurred_at > lag(occurred_at) OVER in_order + INTERVAL 30 MINUTE, true)
               AS opens
    FROM (SELECT DISTINCT * FROM activity_log WHERE account_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY account_id ORDER BY occurred_at, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY occurred_at, event_id)
               AS session_no
    FROM marked
)
SELECT account_id, session_no, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
       count(*) AS events, first(event_type ORDER BY occurred_at, event_id) AS entry_type,
       count(DISTINCT product_id) AS products, bool_or(event_type = 'checkout') AS converted
FROM numbered
GROUP BY account_id, session_no
