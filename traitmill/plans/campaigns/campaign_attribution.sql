WITH touches AS (
    SELECT purchase_id, amount_cents, campaign, send_id,
           coalesce(pow(0.5, epoch_us(ordered_at - sent_at) / 86400e6 / 7), 1) AS weight,
           weight / sum(weight) OVER (PARTITION BY purchase_id) AS share,
           row_number() OVER (PARTITION BY purchase_id ORDER BY sent_at, send_id) AS place,
           count(*) OVER (PARTITION BY purchase_id) AS places
    FROM (SELECT DISTINCT * FROM purchases WHERE status = 'paid') p
    LEFT JOIN (SELECT DISTINCT * FROM campaign_sends WHERE arm = 'contacted') s
        ON s.account_id = p.account_id
       AND sent_at BETWEEN ordered_at - INTERVAL 30 DAY AND ordered_at
)
SELECT purchase_id, campaign, count(send_id) AS touches,
       if(bool_or(place = 1), amount_cents, 0) AS first_cents,
       if(bool_or(place = places), amount_cents, 0) AS last_cents,
       amount_cents * sum(share) AS faded_cents
FROM touches GROUP BY purchase_id, amount_cents, campaign
