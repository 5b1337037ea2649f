WITH views AS (
    SELECT account_id, product_id, max(occurred_at) AS viewed_at
    FROM activity_log WHERE event_type = 'view' AND product_id IS NOT NULL
    GROUP BY account_id, product_id
), recent AS (
    SELECT account_id, list(product_id ORDER BY viewed_at DESC, product_id)[:10] AS products
    FROM views GROUP BY account_id
), latest AS (
    SELECT * FROM purchases WHERE status = 'paid'
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY ordered_at DESC, purchase_id DESC) = 1
)
SELECT account_id, full_name, bio, coalesce(recent.products, []) AS recent_products,
       purchase_id AS last_purchase_id, ordered_at AS last_purchase_at
FROM accounts LEFT JOIN recent USING (account_id) LEFT JOIN latest USING (account_id)
WHERE account_id NOT IN (SELECT account_id FROM consent_log WHERE decision = 'erase')
