WITH members AS (
    FROM campaign_sends WHERE arm IN ('contacted', 'held_out')
    QUALIFY row_number() OVER (
        PARTITION BY campaign, segment_id, account_id ORDER BY sent_at, send_id) = 1
), responses AS (
    SELECT campaign, segment_id, arm, (count(purchase_id) > 0)::INT AS buying,
           coalesce(sum(amount_cents), 0) AS spend
    FROM members m LEFT JOIN (SELECT DISTINCT * FROM purchases WHERE status = 'paid') p
        ON p.account_id = m.account_id
       AND ordered_at >= sent_at AND ordered_at < sent_at + INTERVAL 14 DAY
    GROUP BY campaign, segment_id, arm, m.account_id
), arms AS (
    SELECT campaign, segment_id, arm, count(*) AS n, sum(buying)::BIGINT AS buyers,
           avg(buying) AS mean_buying, var_samp(buying) / n AS buying_variance,
           avg(spend) AS mean_spend, var_samp(spend) / n AS spend_variance
    FROM responses GROUP BY campaign, segment_id, arm
)
SELECT campaign, segment_id, coalesce(c.n, 0) AS contacted, coalesce(h.n, 0) AS held_out,
       coalesce(c.buyers, 0) AS contacted_buyers, coalesce(h.buyers, 0) AS held_out_buyers,
       c.mean_buying - h.mean_buying AS buying_uplift,
       sqrt(c.buying_variance + h.buying_variance) AS buying_error,
       c.mean_spend - h.mean_spend AS spend_uplift,
       sqrt(c.spend_variance + h.spend_variance) AS spend_error
FROM (FROM arms WHERE arm = 'contacted') c
FULL JOIN (FROM arms WHERE arm = 'held_out') h USING (campaign, segment_id)
