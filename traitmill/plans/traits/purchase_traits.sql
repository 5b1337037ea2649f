WITH used AS (
    SELECT DISTINCT * FROM purchases WHERE account_id IS NOT NULL
), refunds AS (
    SELECT account_id, avg((status = 'refunded')::INT) AS refund_rate
    FROM used WHERE status IN ('paid', 'refunded') GROUP BY account_id
), paid AS (
    SELECT *, ordered_at::DATE AS day,
           count(payment) OVER (PARTITION BY account_id, payment) AS with_payment,
           count(brand) OVER (PARTITION BY account_id, brand) AS with_brand,
           day - lag(day) OVER (PARTITION BY account_id ORDER BY day) AS gap
    FROM used LEFT JOIN products USING (product_id) WHERE status = 'paid'
)
SELECT account_id, count(*) AS purchases, refund_rate,
       median(amount_cents) AS median_cents,
       count(*) FILTER (discount_cents > 0) / count(*) AS discount_share,
       avg(gap) FILTER (gap > 0) AS mean_gap_days,
       first(payment ORDER BY with_payment DESC, payment) AS main_payment,
       first(brand ORDER BY with_brand DESC, brand) AS main_brand
FROM paid JOIN refunds USING (account_id)
GROUP BY account_id, refund_rate
