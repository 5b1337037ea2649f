WITH dated AS (
    SELECT account_id, created_at, month::DATE AS as_of,
           (SELECT max(occurred_at) FROM activity_log e
            WHERE e.account_id = a.account_id AND occurred_at < month) AS seen_at
    FROM accounts a
    JOIN generate_series(DATE '2024-02-01', DATE '2024-07-01', INTERVAL 1 MONTH) AS months(month)
        ON created_at < month
)
SELECT account_id, as_of,
       CASE WHEN created_at >= as_of - 30 THEN 'new'
            WHEN seen_at >= as_of - 30 THEN 'active'
            WHEN seen_at >= as_of - 90 THEN 'dormant'
            WHEN seen_at IS NOT NULL THEN 'lost'
            ELSE 'never' END AS stage,
       lag(stage) OVER (PARTITION BY account_id ORDER BY as_of) AS previous_stage,
       (as_of - seen_at::DATE)::INT AS idle_days
FROM dated
