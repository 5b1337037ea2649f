WITH events AS (
    SELECT *, coalesce(occurred_at > lag(occurred_at) OVER own + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT event_id, account_id, occurred_at, event_type FROM activity_log
          WHERE account_id IS NOT NULL)
    WINDOW own AS (PARTITION BY account_id ORDER BY occurred_at, event_id)
    QUALIFY opens OR event_type <> lag(event_type) OVER own
), visits AS (
    SELECT account_id, visit, list(event_type ORDER BY occurred_at, event_id) AS steps
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY account_id ORDER BY occurred_at, event_id)
                        AS visit FROM events)
    GROUP BY account_id, visit
), spans AS (
    SELECT *, unnest(generate_series(first_step + 1, len(steps))) AS last_step
    FROM (SELECT *, generate_subscripts(steps, 1) AS first_step FROM visits)
)
SELECT steps[first_step:last_step] AS path, count(DISTINCT account_id) AS accounts,
       count(DISTINCT (account_id, visit)) AS sessions, count(*) AS occurrences,
       count(*) FILTER (last_step = len(steps)) AS exits,
       count(*) FILTER (list_contains(steps[last_step + 1:], 'checkout')) AS conversions
FROM spans GROUP BY path
HAVING accounts >= greatest(5, (SELECT count(DISTINCT account_id) FROM visits) / 100)
