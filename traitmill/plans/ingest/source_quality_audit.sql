WITH tables(table_name) AS (
    VALUES ('account_changes'), ('activity_log'), ('identity_links'), ('purchases'),
           ('tag_grants'), ('consent_log')
), all_rows(table_name, id, account_id, product_id) AS (
    SELECT 'activity_log', event_id, account_id, product_id FROM activity_log
    UNION ALL SELECT 'purchases', purchase_id, account_id, product_id FROM purchases
    UNION ALL SELECT 'account_changes', change_id, account_id, NULL FROM account_changes
    UNION ALL SELECT 'identity_links', link_id, account_id, NULL FROM identity_links
    UNION ALL SELECT 'tag_grants', grant_id, account_id, NULL FROM tag_grants
    UNION ALL SELECT 'consent_log', record_id, account_id, NULL FROM consent_log
), counts AS (
    SELECT table_name, count(id) AS checked, count(id) - count(DISTINCT id) AS repeated,
           count(id) - count(r.account_id) AS no_account,
           count(r.account_id) - count(a.account_id) AS unknown_account,
           count(r.product_id) - count(p.product_id) AS unknown_product
    FROM tables LEFT JOIN all_rows r USING (table_name)
    LEFT JOIN accounts a ON a.account_id = r.account_id
    LEFT JOIN products p ON p.product_id = r.product_id
    GROUP BY table_name
), checks(table_name, check_name, failed) AS (
    SELECT table_name, 'repeated', repeated FROM counts
    UNION ALL SELECT table_name, 'no_account', no_account FROM counts
    UNION ALL SELECT table_name, 'unknown_account', unknown_account FROM counts
    UNION ALL SELECT table_name, 'unknown_product', unknown_product FROM counts
              WHERE table_name IN ('activity_log', 'purchases')
    UNION ALL SELECT 'activity_log', 'late', count(*) FROM activity_log
              WHERE received_at > occurred_at + INTERVAL 24 HOUR
    UNION ALL SELECT 'activity_log', 'future', count(*) FROM activity_log
              WHERE occurred_at > received_at + INTERVAL 5 MINUTE
    UNION ALL SELECT 'purchases', 'negative_amount', count(*) FROM purchases WHERE amount_cents < 0
    UNION ALL SELECT 'tag_grants', 'empty_period', count(*) FROM tag_grants
              WHERE valid_to <= valid_from
)
SELECT table_name, check_name, checked, failed, failed / nullif(checked, 0) AS failed_share
FROM checks JOIN counts USING (table_name)
