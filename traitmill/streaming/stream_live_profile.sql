WITH used AS (
    SELECT *, row_number() OVER (ORDER BY occurred_at, event_id) AS position
    FROM activity_log
    WHERE account_id IS NOT NULL AND occurred_at <= received_at + INTERVAL 5 MINUTE
), in_cart AS (
    SELECT account_id, product_id
    FROM used WHERE event_type IN ('cart', 'checkout') AND product_id IS NOT NULL
    GROUP BY account_id, product_id HAVING max_by(event_type, position) = 'cart'
), carts AS (
    SELECT account_id, list(product_id ORDER BY product_id) AS products
    FROM in_cart GROUP BY account_id
)
SELECT account_id, max(occurred_at) AS last_seen_at,
       max_by(event_type, position) AS last_event_type,
       max_by(context.platform, position) FILTER (context.platform IS NOT NULL) AS last_platform,
       max_by(search_text, position) FILTER (event_type = 'search' AND search_text <> '')
           AS last_search,
       coalesce(any_value(carts.products), []) AS open_cart
FROM used LEFT JOIN carts USING (account_id)
GROUP BY account_id
