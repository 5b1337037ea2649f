WITH new_devices AS (
    SELECT account_id, min(seen_at) AS added_at
    FROM identity_links WHERE id_type = 'device' AND id_value <> ''
    GROUP BY account_id, id_value
    QUALIFY rank() OVER (PARTITION BY account_id ORDER BY added_at) > 1
), edits AS (
    SELECT account_id, attr, changed_at, last(new_value ORDER BY change_id) AS new_value
    FROM account_changes WHERE op = 'set' AND attr IN ('email', 'phone') GROUP BY ALL
), real_changes AS (
    SELECT account_id, changed_at FROM edits LEFT JOIN accounts USING (account_id)
    WINDOW in_order AS (PARTITION BY account_id, attr ORDER BY changed_at)
    QUALIFY new_value IS DISTINCT FROM if(
        row_number() OVER in_order = 1, if(attr = 'email', email, phone),
        lag(new_value) OVER in_order)
)
SELECT purchase_id, account_id, ordered_at,
       max(changed_at) AS contact_changed_at, max(added_at) AS new_device_at
FROM purchases JOIN real_changes USING (account_id) JOIN new_devices USING (account_id)
WHERE changed_at BETWEEN ordered_at - INTERVAL 7 DAY AND ordered_at
  AND added_at BETWEEN ordered_at - INTERVAL 7 DAY AND ordered_at
GROUP BY ALL
