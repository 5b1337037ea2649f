WITH used AS (
    SELECT DISTINCT event_id, account_id, occurred_at::DATE AS day, hour(occurred_at)::INT AS hour,
           context.platform AS platform
    FROM activity_log WHERE account_id IS NOT NULL AND occurred_at < '2024-07-01'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, hour) AS in_hour,
           count(platform) OVER (PARTITION BY account_id, platform) AS on_platform,
           day - (dense_rank() OVER (PARTITION BY account_id ORDER BY day))::INT AS streak
    FROM used
), measured AS (
    SELECT *, (count(DISTINCT day) OVER (PARTITION BY account_id, streak))::INT AS streak_days
    FROM counted
)
SELECT account_id,
       first(hour ORDER BY in_hour DESC, hour) AS peak_hour,
       count(*) FILTER (isodow(day) >= 6) / count(*) AS weekend_share,
       first(platform ORDER BY on_platform DESC, platform) AS main_platform,
       max(streak_days) AS longest_streak,
       coalesce(max(streak_days) FILTER (day = '2024-06-30'), 0) AS current_streak
FROM measured
GROUP BY account_id
