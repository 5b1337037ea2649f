WITH buyers AS (
    SELECT account_id, (DATE '2024-07-01' - max(ordered_at)::DATE)::INT AS recency_days,
           count(*) AS frequency, sum(amount_cents)::BIGINT AS spend_cents
    FROM (SELECT DISTINCT * FROM purchases)
    WHERE status = 'paid' AND account_id IS NOT NULL AND ordered_at < '2024-07-01'
    GROUP BY account_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
