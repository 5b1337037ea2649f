WITH paid AS (
    SELECT DISTINCT * FROM purchases WHERE status = 'paid'
), facts(account_id, trait, happened_at, amount) AS (
    SELECT account_id, 'events', occurred_at, 1 FROM (SELECT DISTINCT * FROM activity_log)
    UNION ALL SELECT account_id, 'purchases', ordered_at, 1 FROM paid
    UNION ALL SELECT account_id, 'spend_cents', ordered_at, amount_cents FROM paid
), asked AS (
    SELECT account_id, ends, unnest(['events', 'purchases', 'spend_cents']) AS trait
    FROM accounts JOIN (VALUES (DATE '2024-06-01'), (DATE '2024-07-01')) AS periods(ends)
        ON created_at < ends
), measured AS (
    SELECT a.trait, ends, if(sum(amount) > 0, length(bin(sum(amount))), 0) AS band
    FROM asked a LEFT JOIN facts f
        ON f.account_id = a.account_id AND f.trait = a.trait
       AND happened_at >= ends - 30 AND happened_at < ends
    GROUP BY a.account_id, a.trait, ends
), bands AS (
    SELECT trait, count(*) FILTER (ends = '2024-06-01') AS earlier, count(*) - earlier AS later,
           (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY trait) AS p,
           (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY trait) AS q
    FROM measured GROUP BY trait, band
)
SELECT trait, sum(earlier)::BIGINT AS accounts_before, sum(later)::BIGINT AS accounts_now,
       sum((q - p) * ln(q / p)) AS stability_index, stability_index >= 0.1 AS has_drifted
FROM bands
GROUP BY trait
