SELECT segment_id, account_id, tier,
       10 * row_number() OVER (stratum ORDER BY sha256('default:' || account_id))
           <= count(*) OVER stratum AS held_out
FROM {segment_membership}
JOIN (SELECT account_id, coalesce(tier, 'unknown') AS tier FROM accounts) USING (account_id)
WINDOW stratum AS (PARTITION BY segment_id, tier)
