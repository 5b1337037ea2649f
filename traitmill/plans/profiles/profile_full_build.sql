WITH activity AS (
    SELECT account_id, count(DISTINCT event_id) AS events, max(occurred_at) AS last_seen_at,
           count(DISTINCT occurred_at::DATE) FILTER (occurred_at >= '2024-06-01') AS active_days
    FROM activity_log WHERE occurred_at < '2024-07-01'
    GROUP BY account_id
), paid AS (
    SELECT DISTINCT * FROM purchases WHERE status = 'paid' AND ordered_at < '2024-07-01'
), buying AS (
    SELECT account_id, count(*) AS purchases, sum(amount_cents)::BIGINT AS spend_cents,
           max(ordered_at) AS last_purchase_at
    FROM paid GROUP BY account_id
), favourites AS (
    SELECT account_id, category AS top_category
    FROM paid JOIN products USING (product_id) WHERE category IS NOT NULL
    GROUP BY account_id, category
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY sum(amount_cents) DESC, category) = 1
), held AS (
    SELECT account_id, list(DISTINCT tag ORDER BY tag) AS tags
    FROM tag_grants WHERE valid_from <= '2024-07-01' AND coalesce(valid_to > '2024-07-01', true)
    GROUP BY account_id
)
SELECT account_id, city, tier, (DATE '2024-07-01' - created_at::DATE)::INT AS tenure_days,
       coalesce(events, 0) AS events, last_seen_at, coalesce(active_days, 0) AS active_days_30d,
       coalesce(purchases, 0) AS purchases, coalesce(spend_cents, 0) AS spend_cents,
       last_purchase_at, top_category, coalesce(tags, []) AS tags
FROM accounts
LEFT JOIN activity USING (account_id)
LEFT JOIN buying USING (account_id)
LEFT JOIN favourites USING (account_id)
LEFT JOIN held USING (account_id)
WHERE account_id NOT IN (SELECT account_id FROM consent_log WHERE decision = 'erase')
