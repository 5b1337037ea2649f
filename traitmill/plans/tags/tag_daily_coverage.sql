WITH calendar AS (
    SELECT tag, unnest(generate_series(DATE '2023-12-31', DATE '2024-07-01', INTERVAL 1 DAY))::DATE
               AS day
    FROM (SELECT DISTINCT tag FROM tag_grants)
), held AS (
    SELECT DISTINCT tag, day, account_id
    FROM calendar JOIN tag_grants USING (tag)
    WHERE valid_from <= day AND coalesce(valid_to > day, true)
), compared AS (
    SELECT tag, day, today, yesterday
    FROM (SELECT *, true AS today FROM held)
    FULL JOIN (SELECT tag, day + 1 AS day, account_id, true AS yesterday FROM held)
        USING (tag, day, account_id)
)
SELECT tag, day, count(today) AS holders,
       count(today) FILTER (yesterday IS NULL) AS gained,
       count(yesterday) FILTER (today IS NULL) AS lost
FROM calendar LEFT JOIN compared USING (tag, day)
WHERE day >= '2024-01-01'
GROUP BY tag, day
