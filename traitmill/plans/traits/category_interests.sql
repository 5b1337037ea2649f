WITH actions AS (
    SELECT DISTINCT event_id, account_id, category, DATE '2024-07-01' - occurred_at::DATE AS age,
           CASE event_type WHEN 'view' THEN 1 WHEN 'favorite' THEN 3
                           WHEN 'cart' THEN 5 WHEN 'checkout' THEN 10 END AS weight
    FROM activity_log JOIN products USING (product_id)
    WHERE account_id IS NOT NULL AND category IS NOT NULL
)
SELECT account_id, category, count(*) AS events, sum(weight * pow(0.5, age / 30)) AS score,
       score / sum(score) OVER (PARTITION BY account_id) AS share
FROM actions
WHERE weight IS NOT NULL AND age BETWEEN 1 AND 180
GROUP BY account_id, category
