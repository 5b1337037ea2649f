SELECT DISTINCT event_id, account_id, product_id, occurred_at + INTERVAL 24 HOUR AS due_at
FROM activity_log e
WHERE event_type = 'cart' AND account_id IS NOT NULL AND product_id IS NOT NULL
  AND occurred_at < '2024-06-30'
  AND received_at BETWEEN occurred_at - INTERVAL 5 MINUTE AND occurred_at + INTERVAL 72 HOUR
  AND NOT EXISTS (
      SELECT 1 FROM purchases p
      WHERE p.account_id = e.account_id AND p.product_id = e.product_id
        AND p.ordered_at BETWEEN e.occurred_at AND e.occurred_at + INTERVAL 24 HOUR)
