WITH orders AS (
    SELECT DISTINCT * FROM purchases WHERE account_id IS NOT NULL
)
SELECT purchase_id, account_id,
       (SELECT count(*) FROM orders p
        WHERE p.account_id = o.account_id AND p.status = 'paid' AND p.ordered_at < o.ordered_at
       ) AS earlier_purchases,
       (SELECT coalesce(sum(amount_cents), 0)::BIGINT FROM orders p
        WHERE p.account_id = o.account_id AND p.status = 'paid' AND p.ordered_at < o.ordered_at
       ) AS earlier_spend_cents,
       (SELECT count(DISTINCT event_id) FROM activity_log e
        WHERE e.account_id = o.account_id AND e.occurred_at >= o.ordered_at - INTERVAL 7 DAY
          AND e.occurred_at < o.ordered_at AND e.received_at < o.ordered_at
       ) AS events_7d,
       (SELECT count(DISTINCT tag) FROM tag_grants g
        WHERE g.account_id = o.account_id AND g.valid_from <= o.ordered_at
          AND coalesce(g.valid_to > o.ordered_at, true)
       ) AS tags_held
FROM orders o
