WITH deletes AS (
    SELECT * FROM account_changes WHERE op = 'delete'
), standing AS (
    SELECT account_id, attr, new_value, changed_at, change_id
    FROM account_changes c
    WHERE op = 'set' AND attr IN ('email', 'phone', 'city', 'tier')
      AND NOT EXISTS (
          SELECT 1 FROM deletes d
          WHERE d.account_id = c.account_id
            AND (d.changed_at, d.change_id) > (c.changed_at, c.change_id))
    UNION ALL
    SELECT account_id, unnest(['email', 'phone', 'city', 'tier']),
           unnest([email, phone, city, tier]), NULL, NULL
    FROM accounts ANTI JOIN deletes USING (account_id)
), newest AS (
    SELECT * FROM standing
    QUALIFY row_number() OVER (
        PARTITION BY account_id, attr ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT account_id,
       max(new_value) FILTER (attr = 'email') AS email,
       max(new_value) FILTER (attr = 'phone') AS phone,
       max(new_value) FILTER (attr = 'city') AS city,
       max(new_value) FILTER (attr = 'tier') AS tier,
       max(changed_at) AS last_changed_at
FROM newest
GROUP BY account_id
