WITH active AS (
    SELECT DISTINCT account_id FROM activity_log
    WHERE occurred_at >= '2024-06-01' AND occurred_at < '2024-07-01'
), spending AS (
    SELECT account_id, sum(amount_cents) AS spend FROM (SELECT DISTINCT * FROM purchases)
    WHERE status = 'paid' AND ordered_at >= '2024-06-01' AND ordered_at < '2024-07-01'
    GROUP BY account_id
)
SELECT grouping(city, tier, channel)::INT AS rolled_up, city, tier, channel,
       count(*) AS accounts, count(active.account_id) AS active_accounts, count(spend) AS buyers,
       coalesce(sum(spend), 0)::BIGINT AS spend_cents
FROM accounts LEFT JOIN active USING (account_id) LEFT JOIN spending USING (account_id)
GROUP BY CUBE (city, tier, channel)
HAVING count(*) > 0
