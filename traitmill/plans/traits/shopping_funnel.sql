WITH used AS (
    SELECT account_id, product_id, event_type, occurred_at,
           min(occurred_at) FILTER (event_type = 'view')
               OVER (PARTITION BY account_id, product_id) AS viewed_at
    FROM activity_log
    WHERE account_id IS NOT NULL AND product_id IS NOT NULL AND occurred_at < '2024-07-01'
), with_cart AS (
    SELECT *, min(occurred_at) FILTER (event_type = 'cart' AND occurred_at >= viewed_at)
                  OVER (PARTITION BY account_id, product_id) AS carted_at
    FROM used WHERE viewed_at IS NOT NULL
), journeys AS (
    SELECT account_id, product_id, viewed_at, carted_at,
           min(occurred_at) FILTER (event_type = 'checkout' AND occurred_at >= carted_at) AS done_at
    FROM with_cart GROUP BY ALL
)
SELECT account_id, count(*) AS viewed, count(carted_at) AS carted, count(done_at) AS checked_out,
       avg(epoch_us(done_at) - epoch_us(viewed_at)) / 3.6e9 AS hours_to_checkout
FROM journeys
GROUP BY account_id
