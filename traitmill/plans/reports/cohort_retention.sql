WITH joined AS (
    SELECT account_id, date_trunc('week', created_at)::DATE AS cohort_week,
           coalesce(channel, 'unknown') AS channel
    FROM accounts WHERE created_at >= '2024-01-01' AND created_at < '2024-07-01'
), weeks AS (
    SELECT *, unnest(generate_series(cohort_week, DATE '2024-06-24', INTERVAL 7 DAY))::DATE AS week
    FROM joined
), seen AS (
    SELECT DISTINCT account_id, date_trunc('week', occurred_at)::DATE AS week FROM activity_log
)
SELECT cohort_week, channel, ((week - cohort_week) // 7)::INT AS week_no,
       count(*) AS cohort_size, count(seen.week) AS active, active / cohort_size AS retention
FROM weeks LEFT JOIN seen USING (account_id, week)
GROUP BY cohort_week, channel, week_no
