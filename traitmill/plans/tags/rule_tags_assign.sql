WITH seen AS (
    SELECT DISTINCT event_id, account_id, DATE '2024-07-01' - occurred_at::DATE AS age
    FROM activity_log
), paid AS (
    SELECT DISTINCT *, DATE '2024-07-01' - ordered_at::DATE AS age
    FROM purchases WHERE status = 'paid'
), facts(account_id, metric, age, amount) AS (
    SELECT account_id, 'events', age, 1 FROM seen
    UNION ALL SELECT DISTINCT account_id, 'active_days', age, 1 FROM seen
    UNION ALL SELECT account_id, 'purchases', age, 1 FROM paid
    UNION ALL SELECT account_id, 'spend_cents', age, amount_cents FROM paid
), measured AS (
    SELECT a.account_id, tag, rule_id, min_value, max_value,
           coalesce(sum(amount), 0)::BIGINT AS metric_value
    FROM accounts a
    JOIN tag_rules r ON r.metric IN ('events', 'active_days', 'purchases', 'spend_cents')
    LEFT JOIN facts f
        ON f.account_id = a.account_id AND f.metric = r.metric AND age BETWEEN 1 AND window_days
    GROUP BY ALL
)
SELECT account_id, tag, min(rule_id) AS rule_id, min_by(metric_value, rule_id) AS metric_value
FROM measured
WHERE coalesce(metric_value >= min_value, true) AND coalesce(metric_value < max_value, true)
GROUP BY account_id, tag
